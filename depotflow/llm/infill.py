"""Fill-in-the-middle texts for language models that complete gaps.

A text is a row of units, lines unless told otherwise.  Two cuts between units,
drawn from the document's id, part it into prefix, middle and suffix, and the
middle moves to the end.  ``regexp_count`` gives the number of units; then one
pattern a row, with the units counted by possessive quantifiers, captures all three
parts in a single match.  Possessive groups are matched in a loop, without a stack
or a way back, so a text may have any number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*+\n|[^\n]++"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARK = "<[PSM]>"


def drawn(seed: int, key: Column, part: int) -> Column:
    """The ``part``-th (from 0) of the eight 32-bit numbers that a key gives under a seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, unit: str = LINE) -> DataFrame:
    """Rearrange the texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the suffix
    first.  Returns ``doc_id``, the number of units ``n``, ``form`` (``plain``, ``psm``
    or ``spm``), ``prefix_chars`` and ``middle_chars`` (code points, NULL if plain), and
    ``output``.  Texts that hold a mark stay plain, as do empty ones; NULL
    counts as empty.  Equal ids draw equal cuts, so repeated rows give equal
    results; a NULL id draws like an empty one.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    n = F.regexp_count("text", F.lit(unit)).cast("long")
    one, two = (F.pmod(drawn(seed, key, part), F.col("n") + 1) for part in (0, 1))
    plain = (F.col("text") == "") | F.col("text").rlike(_MARK) | (drawn(seed, key, 2) % 100 >= percent)
    suffix_first = drawn(seed, key, 3) % 100 < spm_percent
    cut = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "text", n.alias("n"))
    cut = cut.select(
        "*",
        F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(one, two).alias("first"),
        F.abs(one - two).alias("between"),
    )
    units = lambda count: F.concat(F.lit(f"((?:{unit}){{"), F.col(count).cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), units("first"), units("between"), F.lit("(.*+)"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    done = cut.select("doc_id", "n", "form", output.alias("output"))
    parts = ordered_parts(F.col("output"), F.col("form"))
    chars = lambda i: F.when(F.col("form") != "plain", F.char_length(parts[i]).cast("long"))
    return done.select("doc_id", "n", "form", chars(0).alias("prefix_chars"), chars(1).alias("middle_chars"), "output")


def ordered_parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of a rearranged text.  No part holds a mark, so
    the marks alone part them."""
    found = F.split(output, _MARK, -1)
    places = F.when(form == "spm", F.array(F.lit(2), F.lit(3), F.lit(1))).otherwise(F.array(F.lit(1), F.lit(3), F.lit(2)))
    return F.transform(places, lambda i: F.get(found, i))


def restored(output: Column, form: Column) -> Column:
    """The text as it was before."""
    return F.when(form == "plain", output).otherwise(F.array_join(ordered_parts(output, form), ""))
