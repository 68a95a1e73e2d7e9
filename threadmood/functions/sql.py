"""The comment cleaner as SQL functions, for analysts who work in SQL.

``register_text_functions`` creates temporary SQL functions over the same
patterns as ``threadmood.functions.text``:

* ``tm_clean(body)``        -- lower-cased text with links unwrapped and URLs,
  backslashes removed (NULL becomes '');
* ``tm_tokens(body)``       -- words and marks, in order;
* ``tm_forms(tokens)``      -- struct of ``parsed_text, unigrams, bigrams,
  trigrams`` from a token array;
* ``tm_text_forms(body)``   -- ``tm_forms(tm_tokens(body))``.

They are SQL-bodied functions, so Catalyst inlines them into the plan: no
Python runs per row.  ``register_sql`` also names a comments table so a
plain query can clean it::

    SELECT id, retrieved_on, f.* FROM
      (SELECT id, retrieved_on, tm_text_forms(body) AS f FROM comments)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmood.functions.text import HTTP_PATTERN, MARKS, TOKEN_PATTERN, WWW_PATTERN

_MARK_LIST = ", ".join(f"'{m}'" for m in MARKS)


def _raw(pattern: str) -> str:
    if "'" in pattern:
        raise ValueError("pattern cannot hold a single quote")
    return f"r'{pattern}'"


def function_definitions() -> list[str]:
    """The ``CREATE TEMPORARY FUNCTION`` statements, in dependency order."""
    clean = (
        "replace(regexp_replace(regexp_replace("
        "CASE WHEN contains(t, '](http') THEN tm_unwrap(t) ELSE t END, "
        "{http}, ''), {www}, ''), '\\\\', '')"
    ).format(http=_raw(HTTP_PATTERN), www=_raw(WWW_PATTERN))
    cells = f"transform(tokens, x -> CASE WHEN x IN ({_MARK_LIST}) THEN NULL ELSE x END)"
    mark_end = (
        "CASE WHEN contains(inside, '{mark}') THEN "
        "length(inside) - length(substring_index(inside, '{mark}', -1)) - length('{mark}') END"
    )
    return [
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_link_end(inside STRING) RETURNS INT RETURN greatest("
        + ", ".join(mark_end.format(mark=m) for m in ("](http://", "](https://")) + ")",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_unwrap_at(t STRING, rest STRING, first INT, last INT) RETURNS STRING "
        "RETURN CASE WHEN first > 0 AND first <= last "
        "THEN concat(left(t, first - 1), substr(t, first + 1, last - first), rest) ELSE t END",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_unwrap(t STRING) RETURNS STRING RETURN "
        "tm_unwrap_at(t, substring_index(t, ')', -1), instr(t, '['), "
        "tm_link_end(left(t, length(t) - length(substring_index(t, ')', -1)) - 1)))",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_normalize(body STRING) RETURNS STRING "
        "RETURN translate(lower(coalesce(body, '')), '\\n\\t', '  ')",
        f"CREATE OR REPLACE TEMPORARY FUNCTION tm_clean_normalized(t STRING) RETURNS STRING RETURN {clean}",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_clean(body STRING) RETURNS STRING "
        "RETURN tm_clean_normalized(tm_normalize(body))",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_tokens(body STRING) RETURNS ARRAY<STRING> "
        f"RETURN regexp_extract_all(tm_clean(body), {_raw(TOKEN_PATTERN)}, 0)",
        f"CREATE OR REPLACE TEMPORARY FUNCTION tm_cells(tokens ARRAY<STRING>) RETURNS ARRAY<STRING> RETURN {cells}",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_pairs(w ARRAY<STRING>) RETURNS ARRAY<STRING> "
        "RETURN zip_with(w, slice(w, 2, size(w)), (a, b) -> concat(a, '_', b))",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_triples(p ARRAY<STRING>, w ARRAY<STRING>) RETURNS ARRAY<STRING> "
        "RETURN zip_with(p, slice(w, 3, size(w)), (a, b) -> concat(a, '_', b))",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_forms_of_cells(tokens ARRAY<STRING>, w ARRAY<STRING>, p ARRAY<STRING>) "
        "RETURNS STRUCT<parsed_text: STRING, unigrams: STRING, bigrams: STRING, trigrams: STRING> RETURN "
        "named_struct('parsed_text', array_join(tokens, ' '), "
        "'unigrams', array_join(array_compact(w), ' '), "
        "'bigrams', array_join(array_compact(p), ' '), "
        "'trigrams', array_join(array_compact(tm_triples(p, w)), ' '))",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_forms_of(tokens ARRAY<STRING>, w ARRAY<STRING>) "
        "RETURNS STRUCT<parsed_text: STRING, unigrams: STRING, bigrams: STRING, trigrams: STRING> RETURN "
        "tm_forms_of_cells(tokens, w, tm_pairs(w))",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_forms(tokens ARRAY<STRING>) "
        "RETURNS STRUCT<parsed_text: STRING, unigrams: STRING, bigrams: STRING, trigrams: STRING> RETURN "
        "tm_forms_of(tokens, tm_cells(tokens))",
        "CREATE OR REPLACE TEMPORARY FUNCTION tm_text_forms(body STRING) "
        "RETURNS STRUCT<parsed_text: STRING, unigrams: STRING, bigrams: STRING, trigrams: STRING> RETURN "
        "tm_forms(tm_tokens(body))",
    ]


def register_text_functions(spark: SparkSession) -> None:
    """Create the ``tm_*`` temporary SQL functions in this session."""
    for statement in function_definitions():
        spark.sql(statement)


def register_sql(spark: SparkSession, **tables: DataFrame) -> None:
    """Register the text functions and each DataFrame as a temporary view by its keyword."""
    register_text_functions(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


TEXT_FORMS_QUERY = """
SELECT id, retrieved_on, f.parsed_text, f.unigrams, f.bigrams, f.trigrams
FROM (SELECT id, retrieved_on, tm_text_forms(body) AS f FROM {table})
"""


def text_forms_sql(spark: SparkSession, table: str = "comments") -> DataFrame:
    """The four text forms of ``table`` computed through the SQL functions."""
    return spark.sql(TEXT_FORMS_QUERY.format(table=table))
