from pyspark.sql import functions as F

from screenspark.plans import audits as plan
from screenspark.plans.common import labelled_records

from helpers import duck


def test_same_article_by_id_or_by_text(spark):
    # made-up records: 1 to 3 are evaluated
    kind = "record_id long, pmid long, title string, abstract string"
    evaluated = spark.createDataFrame([(1, 7, "A", None), (2, None, " Some  TITLE", "text\nhere"), (3, None, "B", "")], kind)
    taught = spark.createDataFrame([(11, 7, "Other", "x"), (12, None, "some title", "Text here"), (13, None, "B", ""),
                                    (14, 7, "some title", "text here")], kind)
    got = {r.record_id: r.taught_ids for r in plan.seen_records(evaluated, taught).collect()}
    assert got == {1: [11, 14], 2: [12, 14]}


def test_leakage_audit_laws(spark, sf01):
    got = plan.leakage_audit(spark, sf01).toPandas()
    want = duck(sf01, """
        SELECT p.run_id, count(DISTINCT p.record_id) AS n FROM predictions p
        JOIN predictions s ON s.run_id = 5000 AND s.record_id = p.record_id AND s.split <> 'train'
        JOIN records r ON r.record_id = p.record_id WHERE p.true_label IS NOT NULL GROUP BY p.run_id""")
    assert dict(zip(got.run_id, got.rows)) == dict(zip(want.run_id, want.n))
    clean = got[got.seen_rows == 0]
    assert (clean.recall == clean.unseen_recall).all() and (clean.f1 == clean.unseen_f1).all()
    assert got.seen_rows.sum() > 0 and (got.seen_rows <= got.rows).all()


def test_protocol_audit_laws(spark, sf01):
    got = plan.protocol_audit(spark, sf01).toPandas()
    labelled = labelled_records(spark, sf01)
    topics = {r.topic_id: r["count"] for r in labelled.groupBy("topic_id").count().collect()}
    assert len(got) == 9 * len(topics) and all(topics[t] == n for t, n in zip(got.topic_id, got.rows))
    assert ((got.only_failed <= got.first_failed) & (got.first_failed <= got.failed) & (got.lost <= got.failed)).all()
    failing = plan.failed_criteria(labelled).where(F.exists("criteria", lambda c: c["fails"])).groupBy("topic_id").count()
    assert got.groupby("topic_id").first_failed.sum().loc[lambda x: x > 0].to_dict() == {
        r.topic_id: r["count"] for r in failing.collect()}
