import re
from collections import defaultdict

from pyspark.sql.functions import col, concat_ws, when

from courtform.llm import line_dedup, queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, get_query_plan, with_clashing_columns


def test_detects_boilerplate_by_distinct_site_count_not_frequency(spark):
    rows = [
        (1, "Sign in\nown menu\n\nfirst", "a"),
        (2, "own menu\n \nsecond\n  Sign in\r\ntwo sites", "a"),
        (3, "own menu\nown menu\nsign in\n", "a"),
        (4, "two sites\n\nSign in", "b"),
        (4, "two sites\n\nSign in", "b"),
        (4, "Sign in\n\nsame id", "c"),
        (None, "two sites\nSign in\nno site", None),
        (5, "Sign in", "c"),
        (6, None, "c"),
        (7, "", "c"),
        (8, "Sign in\nlong\n" * 50_000, "c"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = line_dedup.remove_boilerplate(docs, min_sites=3)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]
    actual = result.orderBy("doc_id", "text").collect()
    assert {row.lines for row in actual} == {"own lines"}
    assert [(row.text, row.n_lines, row.n_removed) for row in actual] == [
        ("two sites\nno site", 3, 1),
        ("own menu\n\nfirst", 4, 1),
        ("own menu\n \nsecond\ntwo sites", 5, 1),
        ("own menu\nown menu\nsign in\n", 4, 0),
        ("\nsame id", 3, 1),
        ("two sites\n", 3, 1),
        ("two sites\n", 3, 1),
        ("", 1, 1),
        (None, 0, 0),
        ("", 1, 0),
        ("long\n" * 50_000, 100_001, 50_000),
    ]


def test_spare_syndicated_keeps_article_and_removes_footer(spark, capsys):
    lead = "The harbour reopened on Monday."
    body = "Ferries will run as they did before."
    unique_text = "A text that one site alone has, and that is longer than all it shares: {}".format
    rows = [(n, f"{lead}\n{body}\nSign in", site) for n, site in enumerate("abc")]
    rows += [
        (10 + n, f"{unique_text(n)}\nSign in", site) for n, site in enumerate("aabbcc")
    ]
    rows += [
        (20, "Hi\nSign in", "a"),
        (21, f"{lead}\n{body}\nBy us", None),
        (22, None, "a"),
    ]
    rows += [(23, f"{unique_text(23)}\n{lead}", "a")] * 3
    docs = with_clashing_columns(documents(spark, rows))
    result = line_dedup.remove_boilerplate(docs, min_sites=3, spare_syndicated=True)
    assert [row.text for row in result.orderBy("doc_id").collect()] == [
        *[f"{lead}\n{body}"] * 3,
        *map(unique_text, range(6)),
        *["Hi", f"{lead}\n{body}\nBy us", None],
        *[unique_text(23)] * 3,
    ]
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(result, capsys).split("\n\n")[0]
    )


def test_site_counts_are_exact_near_large_threshold(spark):
    site_counts = [500, *range(1990, 2010), 4000]
    lines = (
        when(col("id") < n_sites, f"on {n_sites} sites") for n_sites in site_counts
    )
    docs = spark.range(4000).select("id", concat_ws("\n", *lines)).toDF("host", "text")
    actual = line_dedup.boilerplate(docs, min_sites=2000, site="host").collect()
    assert sorted(row.n_sites for row in actual if row.is_exact) == list(
        range(2000, 2010)
    )
    assert [3700 < row.n_sites < 4300 for row in actual if not row.is_exact] == [True]


def test_merges_sketches_from_separate_crawls(spark):
    crawls = [
        documents(spark, [(1, "footer", site) for site in sites])
        for sites in ("ab", "bc")
    ]
    merged = line_dedup.merge_sketches(*map(line_dedup.site_sketches, crawls))
    result = line_dedup.boilerplate(
        crawls[0].union(crawls[1]), min_sites=3, sketches=merged
    )
    assert [row.n_sites for row in result.collect()] == [3]


def test_empty_input(spark):
    assert line_dedup.remove_boilerplate(documents(spark, [])).collect() == []


def test_query_matches_sql_and_uses_no_python_udfs(spark, sample, capsys):
    result = queries.texts_without_boilerplate(spark, sample.folder)
    assert_same_rows(result, sample.sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE))
    assert not re.search("Python|Arrow|Pandas|RDD", get_query_plan(result, capsys))


def test_query_matches_reference_implementation(spark, sample):
    docs = sample.rows("documents")
    sites_by_line = defaultdict(set)
    whitespace = " \t\v\f\r"
    for doc in docs:
        doc["lines"] = [] if doc["text"] is None else doc["text"].split("\n")
        for content in {line.strip(whitespace) for line in doc["lines"]} - {""}:
            sites_by_line[content] |= {doc["source"]} - {None}
    expected = []
    for doc in docs:
        kept_lines = [
            line
            for line in doc["lines"]
            if len(sites_by_line[line.strip(whitespace)]) < 10
        ]
        counts = {
            "n_lines": len(doc["lines"]),
            "n_removed": len(doc["lines"]) - len(kept_lines),
        }
        text = doc["text"] and "\n".join(kept_lines)
        expected.append(
            {"doc_id": doc["doc_id"], "source": doc["source"], "text": text} | counts
        )
    assert_same_rows(queries.texts_without_boilerplate(spark, sample.folder), expected)


def test_overwrites_existing_count_columns(spark):
    docs = documents(spark, [(1, "a\nb")]).selectExpr(
        "*", "'own' n_lines", "'own' n_removed"
    )
    cleaned = line_dedup.remove_boilerplate(docs)
    assert cleaned.columns == docs.columns and cleaned.first()[-2:] == (2, 0)
