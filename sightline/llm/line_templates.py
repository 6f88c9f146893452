"""Remove boilerplate lines by mining their templates with a fixed-depth parse tree (He et al., 2017).

The tree routes a line by its token count and then by its leading tokens. Tokens that look like values
(containing a digit, ``@`` or ``://``) are masked as wildcards up front. Within a leaf, each remaining token is a
field. A field stays constant if enough documents in that leaf share its value; otherwise it becomes a wildcard too.
For example, "Posted by Ann in Travel on 3 May" and "Posted by Bo in Travel on 12 May" share one template.

Counting support, instead of comparing each line with earlier ones, makes the result independent of row order and
needs only aggregations and joins on hashes. Texts are parsed once, lines are split into fields only if their leaf
has multiple distinct lines, and no line-level table is broadcast. Only built-in Spark SQL functions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    crc32,
    desc,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from sightline.functions.names import get_unused_column_name
from sightline.llm.frames import (
    identity_of,
    repartition_small_input,
    null_safe_join_key,
    materialize_to_parquet,
    text_or_empty,
)
from sightline.operators.joins import salted_join
from sightline.session import freeing_shuffles

WILDCARD = "<*>"
OTHER_WHITESPACE = "\t\v\f\r"
VALUE_MARKER_PATTERN = r"[0-9@]|://"
VALUE_TOKEN_PATTERN = rf"(?<!\S)\S*?(?:{VALUE_MARKER_PATTERN})\S*"
DOCUMENT_KEYS = ("doc_id", "text_hash", "identity")
LINE_COLUMNS = (*DOCUMENT_KEYS, "line_no", "n_tokens", "variable")


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for recurring templates.

    The first ``leading_tokens`` tokens route a line, and each later token is a field. Fields are generalised only if
    at least a ``similarity`` fraction of the line's tokens stays constant. A line with no letters outside its values
    is not masked.

    A template is recurring if it appears in ``min_documents`` distinct texts, or in two if it is longer than
    ``long_tokens``, since long lines don't repeat by chance. Exact duplicates count once, as do the first document
    containing the template and its near-duplicates: these are left to document deduplication. Near-duplicates share
    at least a ``related_overlap`` fraction of their sketch bytes. A sketch contains the ``sketch_size`` longest
    sentence prefixes and suffixes of a text.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    long_tokens: int = 50
    related_overlap: float = 0.6
    sketch_size: int = 32

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.leading_tokens < 0 or self.sketch_size < 1:
            raise ValueError(f"not a usable tree: {self}")


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that match recurring templates and add a ``dropped_lines`` count, keeping every row.

    A template's first document is the one with the smallest id, nulls first. A document keeps the lines for which
    it is first if their templates total more than ``long_tokens``, so no passage or article is lost from the corpus.
    With ``keep_first``, it keeps them regardless of length. Its near-duplicates keep the same lines, so they remain
    near-duplicates.

    Lines are delimited by ``\\n``. Blank lines and null texts are preserved, a text with no dropped lines is
    unchanged, and one with all lines dropped becomes empty. Identical texts give identical results.
    """
    join_key_col = get_unused_column_name(docs, "identity")
    line_numbers_col = get_unused_column_name(docs, "numbers")
    should_keep = col("like_first") & (
        lit(keep_first) | (col("passage_tokens") > tree.long_tokens)
    )
    with freeing_shuffles(docs.sparkSession):
        lines = _find_recurring_lines(docs, tree, key, text).filter(~should_keep)
        by_document = lines.groupBy(
            null_safe_join_key(col("doc_id"), col("identity")).alias(join_key_col)
        )
        lines_to_drop = materialize_to_parquet(
            by_document.agg(collect_set("line_no").alias(line_numbers_col))
        )
    keyed_docs = docs.withColumn(
        join_key_col, null_safe_join_key(col(key), identity_of(key, text))
    )
    # lines_to_drop grows with the corpus, so prevent Spark from broadcasting it based on its compressed size.
    joined_docs = keyed_docs.join(
        lines_to_drop.hint("shuffle_hash"), join_key_col, "left"
    )
    cleaned_text = when(
        col(line_numbers_col).isNotNull(),
        _remove_lines(col(text), col(line_numbers_col)),
    ).otherwise(col(text))
    updates = {
        text: cleaned_text,
        "dropped_lines": coalesce(array_size(line_numbers_col), lit(0)),
    }
    return joined_docs.withColumns(updates).drop(join_key_col, line_numbers_col)


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each ``template`` that ``drop_template_lines`` removes, as text, with its count of ``documents``."""
    first_lines = (
        _find_recurring_lines(docs, tree, key, text)
        .select("first.*", "documents")
        .distinct()
    )
    template_info = struct("line_no", "variable", "documents")
    templates_by_doc = first_lines.groupBy("identity").agg(
        collect_list(template_info).alias("all")
    )
    texts = docs.select(
        identity_of(key, text).alias("identity"),
        split(text_or_empty(text), "\n").alias("lines"),
    )
    template_lines = (
        texts.dropDuplicates(["identity"])
        .join(templates_by_doc, "identity")
        .select(
            inline(
                transform(
                    "all",
                    lambda entry: entry.withField(
                        "line", get("lines", entry["line_no"])
                    ),
                )
            )
        )
    )

    def render_token(token: Column, position: Column) -> Column:
        return when(
            array_contains("variable", position - tree.leading_tokens), WILDCARD
        ).otherwise(token)

    tokens = split("line", " ")
    return _mask_values(template_lines).select(
        array_join(transform(tokens, render_token), " ").alias("template"), "documents"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Bind the split text to a lambda argument to evaluate it once. As a column, a later filter would re-split it per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTree, key: str, text: str
) -> DataFrame:
    """Return lines that match recurring templates, with each template's ``documents`` count and ``first`` line.

    ``like_first`` flags lines from the template's first document and its near-duplicates. ``passage_tokens`` is the
    total token count of all recurring templates with the same first document.
    """
    parsed_lines = materialize_to_parquet(_parse_lines(docs, tree, key, text))
    matched_lines = materialize_to_parquet(
        _match_templates(parsed_lines.filter("n_tokens > 0").drop("sketch"), tree)
    )
    sketches = (
        parsed_lines.filter("line_no = 0").select("text_hash", "sketch").distinct()
    )
    is_shared = (count("*") >= _min_document_count(tree)) & (
        F.min("text_hash") != F.max("text_hash")
    )
    first_lines = matched_lines.groupBy("template").agg(
        is_shared.alias("shared"), F.min(struct(*LINE_COLUMNS)).alias("first")
    )
    first_lines = first_lines.filter("shared").select(
        "template", "first", "first.text_hash"
    )
    first_lines = first_lines.join(sketches.hint("merge"), "text_hash").selectExpr(
        "template", "first", "sketch AS first_sketch"
    )
    shared_lines = salted_join(
        matched_lines, materialize_to_parquet(first_lines), ["template"], "inner"
    )
    with_sketches = salted_join(
        shared_lines, sketches, ["text_hash"], skewed_like=matched_lines
    )
    overlap_bytes = _sum_piece_bytes(
        array_intersect("sketch.pieces", "first_sketch.pieces")
    )
    is_near_duplicate = overlap_bytes >= tree.related_overlap * greatest(
        "sketch.bytes", "first_sketch.bytes"
    )
    candidate_lines = materialize_to_parquet(
        with_sketches.select(
            "template", "first", *LINE_COLUMNS, is_near_duplicate.alias("like_first")
        )
    )

    occurrences = candidate_lines.select(
        "template",
        "first.text_hash",
        "n_tokens",
        col("text_hash").alias("holder"),
        "like_first",
    )
    is_recurring = (
        1 + count_if(~col("like_first")) >= _min_document_count(tree)
    ).alias("recurs")
    by_template = occurrences.distinct().groupBy("template", "text_hash", "n_tokens")
    template_counts = by_template.agg(count("*").alias("documents"), is_recurring)
    passage_tokens = (
        F.sum("n_tokens").over(Window.partitionBy("text_hash")).alias("passage_tokens")
    )
    recurring_templates = materialize_to_parquet(
        template_counts.filter("recurs").select("template", "documents", passage_tokens)
    )
    return salted_join(candidate_lines, recurring_templates, ["template"], "inner")


def _match_templates(parsed_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign a ``template`` to each line, dropping leaves with too few lines to contain a recurring template."""
    line_count = count("*")
    is_mixed = (line_count >= tree.min_documents) & (F.min("shape") != F.max("shape"))
    leaves = parsed_lines.groupBy("leaf").agg(
        (line_count >= _min_document_count(tree)).alias("full"), is_mixed.alias("mixed")
    )
    lines = salted_join(
        parsed_lines, materialize_to_parquet(leaves.filter("full")), ["leaf"], "inner"
    )
    lines = materialize_to_parquet(
        lines.withColumn("line", when(col("mixed"), col("line")))
    )
    with_templates = salted_join(
        lines.drop("line"),
        materialize_to_parquet(_generalise_templates(lines.filter("mixed"), tree)),
        ["shape"],
    )
    return with_templates.select(
        coalesce("template", "shape").alias("template"), *LINE_COLUMNS
    )


def _min_document_count(tree: TemplateTree) -> Column:
    """Return the minimum document count for a group of equal-length lines to be considered recurring."""
    return when(F.max("n_tokens") > tree.long_tokens, 2).otherwise(tree.min_documents)


def _parse_lines(docs: DataFrame, tree: TemplateTree, key: str, text: str) -> DataFrame:
    """Return each masked ``line`` with its ``leaf`` hash and full-line ``shape`` hash.

    The first line of each text also carries the text's ``sketch``.
    """
    texts = repartition_small_input(
        docs.select(key, text_or_empty(text)).toDF("doc_id", "text")
    )
    fingerprinted = texts.select(
        "doc_id",
        xxhash64("text"),
        identity_of("doc_id", "text"),
        _build_sketch(tree),
        "text",
    )
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = _mask_values(
        fingerprinted.toDF(*DOCUMENT_KEYS, "sketch", "text").select(
            *DOCUMENT_KEYS, "sketch", exploded_lines
        )
    )
    num_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    return lines.withColumn(
        "n_tokens", when(col("line") == "", 0).otherwise(num_spaces + 1)
    ).select(
        *DOCUMENT_KEYS,
        *("line_no", "line", "n_tokens"),
        xxhash64("n_tokens", substring_index("line", " ", tree.leading_tokens)).alias(
            "leaf"
        ),
        xxhash64("line").alias("shape"),
        when(col("line_no") == 0, col("sketch")).alias("sketch"),
    )


def _mask_values(lines: DataFrame) -> DataFrame:
    """Normalise whitespace in each ``line`` and mask value tokens with wildcards, unless no letters would remain."""
    line = col("line")
    space_separated = reduce(
        lambda acc, char: replace(acc, lit(char), lit(" ")), OTHER_WHITESPACE, line
    )
    single_spaced = when(
        line.contains("  "), regexp_replace(line, "  +", " ")
    ).otherwise(line)
    masked = when(
        line.rlike("[0-9@:]"), regexp_replace(line, VALUE_TOKEN_PATTERN, WILDCARD)
    )
    masked_df = (
        lines.withColumn("line", trim(space_separated))
        .withColumn("line", single_spaced)
        .withColumn("masked", masked)
    )
    return masked_df.withColumn(
        "line", when(col("masked").rlike(r"\p{L}"), col("masked")).otherwise(line)
    )


def _build_sketch(tree: TemplateTree) -> Column:
    """Build a sketch of a text's longest ``pieces`` (size and hash packed into one integer) and their total ``bytes``.

    A piece is a sentence prefix or suffix whose byte length is a power of two and at most half the sentence. A single
    edit therefore changes at most one of the two, even in a paragraph with no full stop.
    """
    sentences = split(replace("text", lit(". "), lit(".\n")), "\n").cast(
        "array<binary>"
    )

    def get_piece_size(sentence: Column) -> Column:
        return F.pow(2, floor(log2(length(sentence) + 0.5)) - 1).cast("int")

    def hash_prefix_and_suffix(sentence: Column, size: Column) -> Column:
        return array(
            *(
                size * 2**32 + crc32(substring(sentence, start, size))
                for start in (lit(1), -size)
            )
        )

    def select_longest_pieces(doc_sentences: Column) -> Column:
        pieces = flatten(
            zip_with(
                doc_sentences,
                transform(doc_sentences, get_piece_size),
                hash_prefix_and_suffix,
            )
        )
        return F.slice(reverse(sort_array(array_distinct(pieces))), 1, tree.sketch_size)

    def add_total_bytes(pieces: Column) -> Column:
        return struct(pieces.alias("pieces"), _sum_piece_bytes(pieces).alias("bytes"))

    return transform(
        transform(array(sentences), select_longest_pieces), add_total_bytes
    )[0]


def _sum_piece_bytes(pieces: Column) -> Column:
    return aggregate(
        pieces,
        lit(0).cast("bigint"),
        lambda total, piece: total + shiftright(piece, 32),
    )


def _generalise_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``template`` and ``variable`` field indices of each shape that is similar enough to others.

    A shape's fields are selected in descending order of support until the similarity threshold is met. Fields with
    less than half the support of the last selected field are variable, even if their value is frequent.
    """
    shapes = lines.groupBy("shape", "leaf", "n_tokens", "line").agg(
        count_distinct("text_hash").alias("texts")
    )
    tokens = F.slice(split("line", " "), tree.leading_tokens + 1, col("n_tokens"))
    fields = materialize_to_parquet(shapes).select(
        "*", posexplode(tokens).alias("field", "value")
    )
    fields = fields.select(
        "shape",
        "n_tokens",
        "texts",
        "field",
        xxhash64("leaf", "field", "value").alias("value"),
    )
    support_counts = fields.groupBy("value").agg(F.sum("texts").alias("support"))
    frequent_values = materialize_to_parquet(
        support_counts.filter(col("support") >= tree.min_documents)
    )
    frequent_fields = salted_join(
        fields.drop("texts"), frequent_values, ["value"], "inner"
    )

    tokens = col("n_tokens")
    shape_window = Window.partitionBy("shape")
    num_matching = tree.leading_tokens + count("*").over(
        shape_window.orderBy(desc("support"))
    )
    with_level = frequent_fields.withColumn(
        "level", when(num_matching / tokens >= tree.similarity, col("support"))
    )
    constant_fields = with_level.withColumn(
        "level", F.max("level").over(shape_window)
    ).filter("2 * support >= level")
    variable_indices = array_except(
        sequence(lit(0), F.max(tokens) - tree.leading_tokens - 1), collect_list("field")
    )
    return constant_fields.groupBy("shape").agg(
        bit_xor("value").alias("template"), variable_indices.alias("variable")
    )
