"""Remove boilerplate: the lines that many different sites have. Built-in functions only.

How often a line occurs says little, as one site may repeat its own on every page. Its *spread*, the
number of distinct sites that have it, is estimated by a HyperLogLog sketch per line hash. Sketches
merge in the aggregation, so a line on every page costs one small row per task. Only lines whose
estimate lies near the threshold are counted exactly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from courtform.llm.layout import DOC_KEY, key_columns, keyed_rows, materialise
from courtform.operators.skew import splittable_join

# A sketch with 2**12 registers errs by 1.6% as a rule. "Near" is over twelve times that.
_LOG_REGISTERS = 12
_NEAR = 0.2

_WHITESPACE = " \t\x0b\x0c\r"


def site_sketches(docs: DataFrame, site: str = "source") -> DataFrame:
    """Per ``line_hash``, a ``sketch`` of the sites that have the line, to keep or to merge."""
    sketch = hll_sketch_agg("site_hash", _LOG_REGISTERS).alias("sketch")
    return _explode_site_lines(docs, site).groupBy("line_hash").agg(sketch)


def merge_sketches(*tables: DataFrame) -> DataFrame:
    """The ``site_sketches`` of several crawls together, without reading the crawls again."""
    stacked = reduce(DataFrame.unionByName, tables)
    return stacked.groupBy("line_hash").agg(hll_union_agg("sketch").alias("sketch"))


def boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    sketches: DataFrame | None = None,
) -> DataFrame:
    """The ``line_hash`` of each line on ``min_sites`` or more, its ``n_sites`` and ``is_exact``.

    ``sketches`` are those of ``docs``, if they are at hand already.
    """
    if min_sites < 2:
        raise ValueError("boilerplate is on two sites at least")
    sketches = site_sketches(docs, site) if sketches is None else sketches
    estimate = col("n_sites")
    spread = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("n_sites")
    )
    likely = materialise(spread.filter(estimate >= min_sites * (1 - _NEAR)))
    is_sure = estimate > min_sites * (1 + _NEAR)

    near = likely.filter(~is_sure)
    counted = (
        splittable_join(
            _explode_site_lines(docs, site), near, ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site_hash").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    sure = likely.filter(is_sure).withColumn("is_exact", lit(False))
    return sure.unionByName(counted.withColumn("is_exact", lit(True)))


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    with_counts: bool = True,
    spare_syndicated: bool = False,
) -> DataFrame:
    """Take every ``boilerplate`` line out of ``text``, with counts ``n_lines`` and ``n_removed``.

    Lines end at a line feed, and compare exactly but for ASCII white space at their ends. Blank
    lines stay, and all that stays is unchanged. A document that is itself on ``min_sites`` sites
    is boilerplate throughout, and is left empty.

    With ``spare_syndicated``, such articles survive for near-duplicate removal to keep one of each.
    A *reprint* is a document with over half of its bytes in widespread lines. Reprints keep the
    lines that mostly occur in reprints; every other widespread line goes as before.

    Every row of ``docs`` is kept, repeated ones and those without an id too, with all its columns;
    columns named like the two counts are replaced. A null text stays null and has no lines. A null
    site does not count as a site, but its documents are cleaned. A text of any length is taken
    whole, and no rows give no rows.
    """
    common = materialise(boilerplate(docs, min_sites, site).select("line_hash"))
    lines = _explode_lines(
        docs, *key_columns("text"), octet_length("text").alias("text_bytes")
    )
    going = splittable_join(lines, common, ["line_hash"], "left_semi")
    if spare_syndicated:
        going = _exclude_syndicated(going)
    removals = going.groupBy(*DOC_KEY).agg(collect_set("line_no").alias("removed"))
    rows = keyed_rows(docs, "text").join(removals, DOC_KEY, "left")
    rows = rows.withColumn("lines", split("row.text", "\n"))

    staying = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned = array_join(
        transform(staying, lambda line_no: col("lines")[line_no]), "\n"
    )
    text = when(col("removed").isNull(), col("row.text")).otherwise(cleaned)
    row = col("row").withField("text", text)
    for listed in ("lines", "removed") if with_counts else ():
        row = row.withField(
            f"n_{listed}", greatest(size(listed), lit(0)).cast("bigint")
        )
    return rows.select(row.alias("row")).select("row.*")


def _exclude_syndicated(widespread: DataFrame) -> DataFrame:
    """The occurrences of widespread lines, less those that make up the body of a reprint."""
    in_reprint = 2 * F.sum("line_bytes").over(Window.partitionBy(*DOC_KEY)) > col(
        "text_bytes"
    )
    marked = materialise(
        widespread.distinct().select(
            *DOC_KEY, "line_no", "line_hash", in_reprint.alias("in_reprint")
        )
    )
    mostly = (2 * count_if("in_reprint") > count("*")).alias("in_reprint")
    syndicated = marked.groupBy("line_hash").agg(mostly).filter("in_reprint")
    return splittable_join(marked, syndicated, ["line_hash", "in_reprint"], "left_anti")


def _explode_lines(docs: DataFrame, *columns: Column) -> DataFrame:
    """``columns``, ``line_no``, ``line_hash`` and ``line_bytes`` of each line that is not blank."""
    texts = docs.select(*columns, "text")
    lines = texts.select("*", posexplode(split("text", "\n")).alias("line_no", "line"))
    line_hash = xxhash64(btrim("line", lit(_WHITESPACE)))
    hashed = lines.withColumns(
        {"line_hash": line_hash, "line_bytes": octet_length("line")}
    )
    return hashed.drop("text", "line").filter(col("line_hash") != xxhash64(lit("")))


def _explode_site_lines(docs: DataFrame, site: str) -> DataFrame:
    return _explode_lines(
        docs.filter(col(site).isNotNull()), xxhash64(site).alias("site_hash")
    )
