"""Comment text cleaning and n-grams as native Spark column expressions.

The cleaner turns a comment body into four forms -- parsed text, unigrams,
bigrams and trigrams -- and the token bag the classifiers see.  Every step is
a built-in expression (``regexp_replace``, ``regexp_extract_all`` and array
higher-order functions), so the work stays in the JVM; no Python runs per row.

Rules, in order:

1. lower-case; each newline or tab becomes one space;
2. a Markdown link ``[anchor](http...)`` becomes its anchor.  The match is
   greedy: it runs from the first ``[`` to the last ``)``, and the anchor is
   everything before the last ``](http``, so prose between two links is lost;
3. ``http://`` / ``https://`` and then ``www.`` runs are deleted up to the next
   whitespace; backslashes are deleted;
4. tokens: in each run of non-whitespace, the span from its first to its last
   ASCII letter or digit is one word (whatever lies between); outside that
   span each of ``, . ! ? : ;`` is a mark token and anything else vanishes;
5. bigrams and trigrams join consecutive words by ``_`` and never cross a mark.

Whitespace means the 29 characters Python's ``str.isspace`` accepts, spelled
out because ``\\s`` differs between regex dialects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 29 whitespace characters: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
NON_WHITESPACE = f"[^{WHITESPACE_CLASS}]"

# The six punctuation marks that are tokens of their own and end a clause.
MARKS = [",", ".", "!", "?", ":", ";"]

# Markdown link with an http(s) target; group 1 is the anchor text.
LINK_PATTERN = r"(?s)\[(.*)\]\(https?://.*\)"
HTTP_PATTERN = r"https?://" + NON_WHITESPACE + "+"
WWW_PATTERN = r"www\." + NON_WHITESPACE + "+"
TOKEN_PATTERN = r"[a-z0-9](?:" + NON_WHITESPACE + r"*[a-z0-9])?|[,.!?:;]"

TEXT_FORMS = ["parsed_text", "unigrams", "bigrams", "trigrams"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: str | Column) -> Column:
    """Lower-case; newline and tab become spaces.  NULL becomes ''."""
    return F.translate(F.lower(F.coalesce(_col(text), F.lit(""))), "\n\t", "  ")


def unwrap_links(text: str | Column) -> Column:
    """Replace a Markdown http(s) link by its anchor text.

    The link runs from the first ``[`` over the last ``](http://`` or
    ``](https://`` to the last ``)`` behind it, as LINK_PATTERN matches it
    greedily.  Finding these three places takes time linear in the text, which
    the pattern itself does not where links are left open.
    """
    c = _col(text)

    def unwrapped(t: Column) -> Column:
        rest = F.substring_index(t, ")", -1)
        inside = F.left(t, F.length(t) - F.length(rest) - 1)
        ends = [
            F.when(F.contains(inside, F.lit(mark)), F.length(inside) - F.length(F.substring_index(inside, mark, -1)) - len(mark))
            for mark in ("](http://", "](https://")
        ]
        end = F.greatest(*ends)
        start = F.instr(t, "[")
        anchor = F.concat(F.left(t, start - 1), F.substr(t, start + 1, end - start), rest)
        return F.when((start > 0) & (start <= end), anchor).otherwise(t)

    return F.when(c.contains("](http"), F.get(F.transform(F.array(c), unwrapped), F.lit(0))).otherwise(c)


def strip_urls(text: str | Column) -> Column:
    """Delete ``http(s)://...`` and then ``www....`` up to the next whitespace."""
    return F.regexp_replace(F.regexp_replace(_col(text), HTTP_PATTERN, ""), WWW_PATTERN, "")


def strip_backslashes(text: str | Column) -> Column:
    """Delete every backslash, joining its neighbours."""
    return F.replace(_col(text), F.lit("\\"), F.lit(""))


def cleaned(text: str | Column) -> Column:
    """Rules 1 to 3: the text the tokenizer reads."""
    return strip_backslashes(strip_urls(unwrap_links(normalize(text))))


def tokens(text: str | Column) -> Column:
    """Words and marks of already-cleaned text, in order."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def _is_mark(token: Column) -> Column:
    return token.isin(MARKS)


def words_or_null(token_array: str | Column) -> Column:
    """The token array with each mark replaced by NULL (clause boundaries)."""
    return F.transform(_col(token_array), lambda t: F.when(_is_mark(t), F.lit(None)).otherwise(t))


def unigram_array(token_array: str | Column) -> Column:
    """Words only, in order, repeats kept."""
    return F.filter(_col(token_array), lambda t: ~_is_mark(t))


def adjacent_pairs(cells: str | Column) -> Column:
    """``a_b`` for each adjacent pair, NULL where either side is NULL.

    ``cells`` holds words with NULL at marks; the result keeps one slot per
    position (NULL at the end), so it can be extended to triples.
    """
    w = _col(cells)
    return F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit("_"), b))


def extend_pairs(pair_cells: str | Column, cells: str | Column) -> Column:
    """``a_b_c`` from the uncompacted pairs and the word cells."""
    w = _col(cells)
    return F.zip_with(_col(pair_cells), F.slice(w, 3, F.size(w)), lambda p, c: F.concat(p, F.lit("_"), c))


def with_text_arrays(df: DataFrame, text_col: str = "body", prefix: str = "_tm_") -> DataFrame:
    """Add ``tokens``, ``unigram_terms``, ``bigram_terms`` and ``trigram_terms`` arrays.

    Each costly expression is projected once and then referenced by column, so
    no lambda recomputes the tokenizer per element.
    """
    cells = f"{prefix}cells"
    pairs = f"{prefix}pairs"
    staged = df.withColumn("tokens", tokens(cleaned(text_col)))
    staged = staged.withColumn(cells, words_or_null("tokens"))
    staged = staged.withColumn(pairs, adjacent_pairs(cells))
    return (
        staged.withColumn("unigram_terms", unigram_array("tokens"))
        .withColumn("bigram_terms", F.array_compact(F.col(pairs)))
        .withColumn("trigram_terms", F.array_compact(extend_pairs(pairs, cells)))
        .drop(cells, pairs)
    )


def with_text_forms(df: DataFrame, text_col: str = "body", keep_arrays: bool = False) -> DataFrame:
    """Add the four space-joined text forms of ``text_col`` (NULL text gives '')."""
    arrays = with_text_arrays(df, text_col)
    out = (
        arrays.withColumn("parsed_text", F.array_join("tokens", " "))
        .withColumn("unigrams", F.array_join("unigram_terms", " "))
        .withColumn("bigrams", F.array_join("bigram_terms", " "))
        .withColumn("trigrams", F.array_join("trigram_terms", " "))
    )
    if not keep_arrays:
        out = out.drop("tokens", "unigram_terms", "bigram_terms", "trigram_terms")
    return out


def with_token_bag(df: DataFrame, text_col: str = "body", out_col: str = "tokens") -> DataFrame:
    """Add the token bag: tokens, then unigrams, bigrams and trigrams, in that order.

    Every word appears twice (as token and as unigram) and marks are terms; an
    empty or NULL body gives an empty array, never NULL.
    """
    arrays = with_text_arrays(df, text_col)
    bag = F.concat(F.col("tokens"), F.col("unigram_terms"), F.col("bigram_terms"), F.col("trigram_terms"))
    out = arrays.withColumn("_tm_bag", bag).drop("tokens", "unigram_terms", "bigram_terms", "trigram_terms")
    return out.withColumnRenamed("_tm_bag", out_col)


def clause_array(token_array: str | Column) -> Column:
    """Runs of words between marks, each as a space-joined string; empty runs dropped.

    Marks become newlines (which no word can hold), the tokens are joined
    by spaces, and the text is split at the newlines.
    """
    marked = F.transform(_col(token_array), lambda t: F.when(_is_mark(t), F.lit("\n")).otherwise(t))
    runs = F.split(F.array_join(marked, " "), " ?\n ?")
    return F.filter(runs, lambda r: r != F.lit(""))


# DuckDB SQL of the same rules over a relation ``comments``, one CTE per step.
TEXT_STEPS_SQL = f"""
normalized AS (
  SELECT id, retrieved_on, translate(lower(coalesce(body, '')), chr(10) || chr(9), '  ') AS t FROM comments),
unwrapped AS (
  SELECT id, retrieved_on, CASE WHEN contains(t, '](http')
         THEN regexp_replace(t, '{LINK_PATTERN}', '\\1', 'g') ELSE t END AS t FROM normalized),
stripped AS (
  SELECT id, retrieved_on,
         regexp_replace(regexp_replace(t, '{HTTP_PATTERN}', '', 'g'), '{WWW_PATTERN}', '', 'g') AS t FROM unwrapped),
unslashed AS (SELECT id, retrieved_on, replace(t, chr(92), '') AS t FROM stripped),
tokenized AS (SELECT id, retrieved_on, regexp_extract_all(t, '{TOKEN_PATTERN}', 0) AS tokens FROM unslashed),
celled AS (
  SELECT id, retrieved_on, tokens,
         list_transform(tokens, lambda x: CASE WHEN x IN (',', '.', '!', '?', ':', ';') THEN NULL ELSE x END) AS w
  FROM tokenized),
grams AS (
  SELECT id, retrieved_on, tokens,
         list_filter(w, lambda x: x IS NOT NULL) AS uni,
         list_filter(list_transform(w, lambda x, i: x || '_' || w[i + 1]), lambda x: x IS NOT NULL) AS bi,
         list_filter(list_transform(w, lambda x, i: x || '_' || w[i + 1] || '_' || w[i + 2]), lambda x: x IS NOT NULL) AS tri
  FROM celled)
"""

TEXT_FORMS_SQL = "WITH " + TEXT_STEPS_SQL + """
SELECT id, retrieved_on, array_to_string(tokens, ' ') AS parsed_text, array_to_string(uni, ' ') AS unigrams,
       array_to_string(bi, ' ') AS bigrams, array_to_string(tri, ' ') AS trigrams
FROM grams
"""

TOKEN_BAG_SQL = "WITH " + TEXT_STEPS_SQL + """
SELECT id, retrieved_on, list_concat(list_concat(list_concat(tokens, uni), bi), tri) AS tokens FROM grams
"""
