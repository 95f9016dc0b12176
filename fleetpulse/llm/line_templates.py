"""Boilerplate line removal, including lines that differ only in a name, date or counter.

Templates are mined with a variant of the fixed-depth tree log parser of He, Zhu, Zheng and Lyu ("Drain", 2017). A
line's token count and leading tokens determine its leaf. Inserting lines one at a time is order-dependent, so each
position is instead decided by a majority vote among the leaf's distinct lines: majority tokens are constants and the
rest are variables. Unmatched lines are split into subgroups for another round. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from fleetpulse.llm.subsets import KeyBloomFilter
from fleetpulse.llm.text import has_word, lines, version, row_as_struct
from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize

# Tokens containing a digit, an at sign or a URL scheme are masked as variables before voting.
_VARIABLE_TOKEN_PATTERN = "(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*"


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for mining templates and deciding which ones recur.

    - `depth`: the number of leading tokens that determine a line's leaf.
    - `min_votes`: the minimum number of distinct lines that must have a token at the same position for it to be a
      constant, regardless of leaf size.
    - `similarity`: the fraction of a line's tokens that must be constants for the rest to become variables. At least
      one constant must follow the leading tokens, so short sentences are not merged just for sharing a prefix.
    - `min_documents`: the minimum document frequency of a recurring template. Exact duplicates need only two documents.
    """

    depth: int = 2
    min_votes: int = 3
    similarity: float = 0.6
    min_documents: int = 5


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = False
) -> DataFrame:
    """Remove lines that match recurring templates, returning one row per row of `docs`.

    The output has the original row as the struct `document`, the cleaned `text`, the original line count `n_lines`,
    and the zero-based line numbers `dropped_lines`.

    With `keep_first`, each template's first line in the document with the smallest `doc_id` is kept, so one copy of a
    heavily duplicated document remains. Any other line with identical tokens in two or more documents is always
    deduplicated to its first occurrence, regardless of length.

    Lines are split on line feeds and tokens on ASCII whitespace. Lines without tokens are always kept, null text stays
    null, and a text with every line removed becomes empty. Rows with the same `doc_id` (including null) and `text`
    count as one document and get the same result. Repeats within one document do not make a template recurring. Long
    texts are not truncated, other columns are preserved in `document`, and empty input produces no rows.
    """
    doc_key = struct("doc_id", version()).alias("key")
    tokenized = _tokenize_lines(docs.select(doc_key, "text"), rules.depth)
    line_hashes = materialize(
        tokenized.select("key", "line_no", "leaf", "shape", "wording")
    )
    lines_to_drop = _find_recurring_lines(
        line_hashes,
        _assign_templates(tokenized, line_hashes, rules),
        rules.min_documents,
        keep_first,
    )
    return (
        docs.select(doc_key, row_as_struct(docs).alias("document"))
        .join(
            lines_to_drop.groupBy("key").agg(
                sort_array(collect_set("line_no")).alias("drops")
            ),
            "key",
            "left",
        )
        .withColumn("lines", pushdown_barrier(lines("document.text")))
        .select(
            "document",
            when(col("drops").isNull(), col("document.text"))
            .otherwise(_join_remaining_lines())
            .alias("text"),
            when(col("document.text") != "", size("lines"))
            .otherwise(0)
            .alias("n_lines"),
            coalesce("drops", array()).alias("dropped_lines"),
        )
    )


def remove_boilerplate(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Keep only the first occurrence of each recurring template or line, and drop documents left blank as a result.

    All columns are preserved; `n_chars`, if present, is recomputed for modified texts.
    """
    cleaned = drop_recurring_lines(docs, rules, keep_first=True)
    is_unchanged = size("dropped_lines") == 0
    row = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("document.n_chars")).otherwise(length)
        )
    rows = cleaned.select(
        is_unchanged.alias("untouched"), pushdown_barrier(row).alias("row")
    )
    return rows.filter(col("untouched") | has_word("row.text")).select("row.*")


def _tokenize_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with its `tokens`, their hash `shape`, and its `leaf`.

    `tokens` is the line with whitespace normalised and obvious variables masked. `wording` is the hash before masking,
    or null if it equals `shape`.
    """
    line, normalized, masked, tokens = (
        col(name) for name in ("line", "spaced", "masked", "tokens")
    )
    is_plain = ~(
        line.rlike(r"[0123456789@\t\x0B\f\r]")
        | line.contains("  ")
        | line.contains("://")
    )
    normalize_expr = when(col("is_plain"), line).otherwise(
        regexp_replace(line, r"\s+", " ")
    )
    mask_expr = when(
        ~col("is_plain"), regexp_replace(normalized, _VARIABLE_TOKEN_PATTERN, "<*>")
    )
    token_count = octet_length(tokens) - octet_length(replace(tokens, lit(" "))) + 1
    unmasked_hash = when(tokens != normalized, xxhash64(normalized))
    return (
        docs.select("key", posexplode(lines("text")).alias("line_no", "line"))
        .filter(has_word(line))
        .withColumn("is_plain", is_plain)
        .withColumn("spaced", trim(normalize_expr))
        .withColumn("masked", mask_expr)
        # Use the unmasked line if masking leaves no letters, so rows of numeric data do not collapse into a template.
        .withColumn(
            "tokens",
            pushdown_barrier(
                when(masked.rlike(r"\p{L}"), masked).otherwise(normalized)
            ),
        )
        .withColumn(
            "leaf",
            pushdown_barrier(
                xxhash64(token_count, substring_index(tokens, " ", depth))
            ),
        )
        .select(
            "key",
            "line_no",
            "leaf",
            "tokens",
            xxhash64(tokens).alias("shape"),
            unmasked_hash.alias("wording"),
        )
    )


def _assign_templates(
    tokenized: DataFrame, line_hashes: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return a (`shape`, `template`) row for each template a line matches. Unmatched lines act as their own template.

    Lines are first grouped by leaf. A line that shares enough tokens with its group's majority gets the group's
    template, regardless of which positions differ. The rest are split into subgroups and voted on again until none
    remain, so among any `min_votes` lines that share enough tokens, at least one gets a template. Each subgroup is at
    most half the size of its parent, which bounds the number of iterations.
    """
    leaf_sizes = line_hashes.groupBy("leaf").agg(
        count_distinct("shape").alias("voters")
    )
    large_leaf_filter = KeyBloomFilter(
        leaf_sizes.filter(col("voters") >= rules.min_votes)
    )
    leaf = col("leaf")
    tokens = split("tokens", " ")
    # A cell is a hash of (leaf, position, token). The whole prefix is one cell, so its vote count is the group size.
    suffix_cells = transform(
        F.slice(tokens, rules.depth + 1, size(tokens)),
        lambda token, i: xxhash64(leaf, i, token),
    )
    min_suffix_matches = greatest(
        ceil(rules.similarity * size(tokens)).cast("int") - rules.depth, lit(1)
    )
    candidates = materialize(
        large_leaf_filter.hits(tokenized.select("leaf", "tokens"), "leaf").distinct()
    ).select(
        leaf.alias("group"),
        xxhash64("tokens").alias("shape"),
        (min_suffix_matches + 1).alias("needed"),
        array_append(suffix_cells, leaf).alias("cells"),
    )
    matches_majority = (
        2 * element_at("ranked", -col("needed"))["votes"]
        > element_at("ranked", -1)["votes"]
    )
    assignments = []
    while True:
        ranked = materialize(_rank_frequent_cells(candidates, rules.min_votes))
        assignments.append(
            ranked.filter(matches_majority).select(
                "shape", col("group").alias("template")
            )
        )
        if ranked.filter(~matches_majority).isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        candidates = _expand_to_subgroups(ranked.filter(~matches_majority))


def _rank_frequent_cells(candidates: DataFrame, min_votes: int) -> DataFrame:
    """Return lines with at least `needed` frequent cells, listing those cells in `ranked` by ascending frequency.

    A cell is frequent if it has at least `min_votes` in its group. `backers` is an XOR fingerprint of the lines that
    contain a cell, so it is equal for cells that occur in exactly the same lines.
    """
    line_cells = candidates.select(
        "group", "shape", "needed", explode("cells").alias("cell")
    )
    cell_counts = line_cells.groupBy("cell", "group").agg(
        count("*").alias("votes"), bit_xor("shape").alias("backers")
    )
    cell_counts = materialize(cell_counts.filter(col("votes") >= min_votes))
    return (
        KeyBloomFilter(cell_counts)
        .hits(line_cells, "cell")
        .join(cell_counts, ["cell", "group"])
        .groupBy("group", "shape", "needed")
        .agg(
            sort_array(collect_list(struct("votes", "backers", "cell"))).alias("ranked")
        )
        .filter(size("ranked") >= col("needed"))
    )


def _expand_to_subgroups(unmatched: DataFrame) -> DataFrame:
    """Explode each line into one row per cell that could be its template's rarest constant, dropping earlier cells.

    This puts all lines of a template in a common subgroup, regardless of where their variables are. Cells with equal
    `backers` map to the same subgroup.
    """
    ranked, start = col("ranked"), col("start")
    start_indices = F.filter(
        sequence(lit(0), size(ranked) - col("needed")),
        lambda i: ~ranked[i]["backers"].eqNullSafe(get(ranked, i - 1)["backers"]),
    )
    return unmatched.withColumn("start", explode(start_indices)).select(
        xxhash64("group", ranked[start]["backers"]).alias("group"),
        "shape",
        "needed",
        F.slice("ranked.cell", start + 1, size(ranked)).alias("cells"),
    )


def _find_recurring_lines(
    line_hashes: DataFrame, assignments: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the `key` and `line_no` of lines to drop, with one row per matching template or exact duplicate rule."""
    frequent_shapes = (
        line_hashes.groupBy("shape")
        .count()
        .filter(col("count") >= min(min_documents, 2))
    )
    template, unmasked_hash = (
        coalesce(name, "shape").alias(name) for name in ("template", "wording")
    )
    candidates = frequent_shapes.join(assignments, "shape", "full").select(
        "shape", template
    )
    occurrences = materialize(
        join_aggregate(line_hashes, candidates, ["shape"]).select(
            "template", unmasked_hash, "key", "line_no"
        )
    )
    location = struct("key", "line_no")

    def find_duplicates(
        group_col: str, min_doc_count: int, exclude_first: bool
    ) -> DataFrame:
        recurring = (
            occurrences.groupBy(group_col)
            .agg(
                count_distinct("key").alias("documents"), F.min(location).alias("first")
            )
            .filter(col("documents") >= min_doc_count)
        )
        matches = join_aggregate(occurrences, recurring, [group_col])
        return (
            matches.filter(location != col("first")) if exclude_first else matches
        ).select("key", "line_no")

    return find_duplicates("template", min_documents, keep_first).unionByName(
        find_duplicates("wording", 2, exclude_first=True)
    )


def _join_remaining_lines() -> Column:
    remaining_indices = array_except(sequence(lit(0), size("lines") - 1), "drops")
    return array_join(
        transform(remaining_indices, lambda line_no: col("lines")[line_no]), "\n"
    )
