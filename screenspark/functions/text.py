"""Column builders for record text: cleaning, combining, years, tokens, tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() defines it: tab..CR, the four
# separator controls, NEL and every Unicode space separator (Zs, Zl, Zp).
WHITESPACE_RUN = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+"
# C0 and C1 control characters, U+0000-U+001F and U+007F-U+009F.
CONTROL = r"\p{Cc}"
# A token: two or more Unicode letters, digits or underscores.
TOKEN = r"[\p{L}\p{N}_]{2,}"
# First 19xx or 20xx anywhere in a date string, no word boundary needed.
YEAR_IN_DATE = r"(19|20)[0-9]{2}"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Null to '', whitespace runs to one space, then controls dropped, then trimmed.

    The order matters: a control between two spaces leaves a double space.
    """
    x = F.coalesce(_c(c), F.lit(""))
    x = F.regexp_replace(x, WHITESPACE_RUN, " ")
    x = F.regexp_replace(x, CONTROL, "")
    return F.trim(x)


def combine_keep(title, abstract) -> Column:
    """title + ' ' + abstract, with null parts as ''; a null title gives ' abstract'."""
    return F.concat(F.coalesce(_c(title), F.lit("")), F.lit(" "), F.coalesce(_c(abstract), F.lit("")))


def combine_skip(title, abstract) -> Column:
    """Space-trimmed parts joined by one space, skipping empty or null parts."""
    def part(c):
        t = F.trim(_c(c))
        return F.when(t != "", t)
    return F.concat_ws(" ", part(title), part(abstract))


def year_from_date(c) -> Column:
    y = F.regexp_extract(_c(c), YEAR_IN_DATE, 0)
    return F.when(y != "", y.cast("int")).cast("int")


def tokens(c) -> Column:
    """Lower-cased tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(TOKEN), 0)


def ngrams(tok, n_min: int = 1, n_max: int = 1) -> Column:
    """All word n-grams with n_min <= n <= n_max, joined by one space.

    Each n-gram array zips the (n-1)-gram array with the tokens shifted by
    n-1; positions past the end pair with null and are dropped, so short
    texts give no partial n-grams. No lambda refers to the token array
    itself, so it is computed once per record rather than once per token.
    """
    tok = _c(tok)
    parts, prev = [], tok
    for n in range(1, n_max + 1):
        if n > 1:
            shifted = F.slice(tok, n, F.size(tok))
            prev = F.zip_with(prev, shifted, lambda x, y: F.concat(x, F.lit(" "), y))
        if n >= n_min:
            parts.append(tok if n == 1 else F.filter(prev, lambda g: g.isNotNull()))
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def remove_stop_words(tok, stop_words) -> Column:
    """Drop stop words before n-grams are formed (so n-grams span them)."""
    if not stop_words:
        return _c(tok)
    words = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.filter(_c(tok), lambda t: ~F.array_contains(words, t))


def tag_list(c) -> Column:
    """Subject tags: split on ';', trimmed of spaces, empties dropped, repeats once."""
    parts = F.transform(F.split(F.coalesce(_c(c), F.lit("")), ";"), lambda t: F.trim(t))
    return F.array_distinct(F.filter(parts, lambda t: t != ""))


def tag_words(c) -> Column:
    """Distinct lower-cased words of the subject tag string."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(_c(c), F.lit(""))), F.lit(TOKEN), 0))
