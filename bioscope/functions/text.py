"""Text analysis as column expressions.

Two analyzers turn free text into terms:

* **standard**: tokenise, lower-case.
* **english**: tokenise, strip a trailing possessive ``'s``, lower-case, fold
  Latin diacritics to ASCII, drop English stop words.  No stemming, so
  "inhibitor" and "inhibitors" stay distinct.

Tokens are the maximal matches of :data:`TOKEN_PATTERN` and are numbered from
0 in text order; stop words are removed after numbering, so positions keep
their gaps.  Everything here is built from Spark SQL functions (regex
extraction, higher-order ``transform``/``filter``, ``translate``), so the
analysis runs inside the JVM on every executor with no Python in the loop.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word tokens: runs of letters joined by apostrophes, periods or colons; runs
#: of digits joined by apostrophes, periods, commas or semicolons; and
#: underscores; any of these glued together.  An approximation of Unicode word
#: boundaries.  The possessive quantifiers never give back what they matched, so
#: a token of any length needs no stack.
TOKEN_PATTERN = r"(?:\p{L}++(?:['’.:]\p{L}++)*+|\p{N}++(?:['’.,;]\p{N}++)*+|_)++"

#: A trailing possessive, with a straight or curly apostrophe, in any case.
POSSESSIVE_PATTERN = r"['’][sS]$"

#: The English stop list used by the english analyzer (33 words).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

#: Lower-case Latin letters whose base letter is not reached by Unicode
#: decomposition, with the ASCII text they fold to.
LATIN_SPECIAL_FOLDS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ł": "l",
    "ħ": "h",
    "ŧ": "t",
    "ı": "i",
    "þ": "th",
}


def _latin_folds() -> tuple[str, str, dict[str, str]]:
    """Fold table for lower-case Latin letters with diacritics.

    Built by rule: every lower-case letter in the Latin-1 Supplement, Latin
    Extended-A/B, IPA and Latin Extended Additional blocks whose canonical
    decomposition, with combining marks removed, is plain ASCII letters, or
    whose Unicode name is that of one letter "WITH" a stroke, hook or the like.
    Returns (single-letter sources, their targets, multi-letter expansions).
    """
    src, dst, expand = [], [], dict(LATIN_SPECIAL_FOLDS)
    ranges = [(0x00C0, 0x02B0), (0x1E00, 0x1F00)]
    for lo, hi in ranges:
        for cp in range(lo, hi):
            ch = chr(cp)
            if ch in expand or not ch.islower():
                continue
            base = "".join(
                c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
            )
            named = re.fullmatch(r"LATIN SMALL LETTER ([A-Z]) WITH .*", unicodedata.name(ch, ""))
            if base == ch and named:
                base = named[1].lower()
            if base == ch or not base.isascii() or not base.isalpha():
                continue
            if len(base) == 1:
                src.append(ch)
                dst.append(base)
            else:
                expand[ch] = base
    singles = {k: v for k, v in expand.items() if len(v) == 1}
    for k, v in singles.items():
        src.append(k)
        dst.append(v)
        del expand[k]
    return "".join(src), "".join(dst), expand


FOLD_FROM, FOLD_TO, FOLD_EXPAND = _latin_folds()


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` in order; NULL for NULL text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def fold_ascii(col: Column) -> Column:
    """Fold lower-case Latin letters with diacritics to ASCII."""
    out = F.translate(col, FOLD_FROM, FOLD_TO)
    for ch, repl in FOLD_EXPAND.items():
        out = F.replace(out, F.lit(ch), F.lit(repl))
    return out


def english_term(token: Column) -> Column:
    """Normalise one token: possessive, lower case, ASCII folding.

    The dotted capital I is folded first, as its lower case is two characters.
    """
    bare = F.translate(F.regexp_replace(token, POSSESSIVE_PATTERN, ""), "İ", "I")
    return fold_ascii(F.lower(bare))


def standard_term(token: Column) -> Column:
    return F.lower(token)


def is_stop_word(term: Column) -> Column:
    return term.isin(ENGLISH_STOP_WORDS)


def english_terms(text: Column) -> Column:
    """Array of English terms of ``text`` (stop words removed, repeats kept)."""
    return F.filter(F.transform(tokens(text), english_term), lambda t: ~is_stop_word(t))


def english_term_set(text: Column) -> Column:
    """Distinct English terms of ``text``; an empty array for NULL text."""
    return F.coalesce(F.array_distinct(english_terms(text)), F.array().cast("array<string>"))


def _analyze(df: DataFrame, keys: list[str], fields: list[str], english: bool) -> DataFrame:
    keys = list(keys)
    parts = []
    for field in fields:
        exploded = df.where(F.col(field).isNotNull()).select(
            *keys,
            F.lit(field).alias("field"),
            F.posexplode(tokens(F.col(field))).alias("pos", "token"),
        )
        if english:
            term = english_term(F.col("token"))
            out = exploded.select(*keys, "field", "pos", term.alias("term")).where(
                ~is_stop_word(F.col("term"))
            )
        else:
            out = exploded.select(*keys, "field", "pos", standard_term(F.col("token")).alias("term"))
        parts.append(out)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def analyze_english(df: DataFrame, keys: list[str] | str, fields: list[str] | str) -> DataFrame:
    """Term table ``(keys..., field, pos, term)`` of the English analyzer.

    One row per surviving token of each non-null field value.  ``pos`` is the
    token's 0-based position before stop-word removal.
    """
    keys = [keys] if isinstance(keys, str) else keys
    fields = [fields] if isinstance(fields, str) else fields
    return _analyze(df, keys, fields, english=True)


def analyze_standard(df: DataFrame, keys: list[str] | str, fields: list[str] | str) -> DataFrame:
    """Term table ``(keys..., field, pos, term)`` of the standard analyzer."""
    keys = [keys] if isinstance(keys, str) else keys
    fields = [fields] if isinstance(fields, str) else fields
    return _analyze(df, keys, fields, english=False)


def text_match(
    df: DataFrame, fields: list[str], query: str, mode: str = "any"
) -> DataFrame:
    """Rows whose analysed ``fields`` hold any (or all) of the query's terms.

    The query string is analysed with the same English expressions as the
    documents (Catalyst folds it to a constant).  Matching is on whole terms,
    unranked.  A query without terms matches nothing.
    """
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    q = english_term_set(F.lit(query))
    doc_terms = english_term_set(F.col(fields[0]))
    for f in fields[1:]:
        doc_terms = F.array_union(doc_terms, english_term_set(F.col(f)))
    if mode == "any":
        cond = F.arrays_overlap(doc_terms, q)
    else:
        cond = F.size(F.array_except(q, doc_terms)) == 0
    return df.where((F.size(q) > 0) & F.coalesce(cond, F.lit(False)))
