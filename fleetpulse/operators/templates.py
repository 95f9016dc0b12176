"""Mine templates from log messages.

The only assumption about message formats is that numbers are variables. Entries are deduplicated into a much smaller
set of *shapes* (messages with their numbers masked), and templates are learned by comparing those:

1. A token is variable if several shapes differ only in that token. Masking it makes more shapes match, so this
   repeats until convergence. Shapes are grouped by a hash of their other tokens, which avoids pairwise comparison.
2. A rare shape without such neighbours is assigned to an existing template that it matches.
3. A prefix followed by many distinct tokens and many distinct lengths marks the start of free text.

A *form* is an intermediate template: a partially masked token list shared by one or more shapes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetpulse.plans.barrier import pushdown_barrier
from fleetpulse.plans.joins import join_aggregate
from fleetpulse.session import materialize

NUMBER_PLACEHOLDER = "<n>"
VARIABLE_PLACEHOLDER = "<*>"
FREE_TEXT_PLACEHOLDER = "<...>"

# The key of a `key=value` pair is a separate token, so it is preserved when the value is masked.
_TOKEN_PATTERN = r"\w++=|\S++"


def learn_templates(
    entries: DataFrame, min_variants: int = 3, min_suffixes: int = 8
) -> DataFrame:
    """Map each message `shape` to a `template`, such as `Call ok upstream=<*> in <n>ms`, and its hash, `template_id`.

    A token becomes `<*>` once `min_variants` distinct values occur at its position. A suffix becomes `<...>` once its
    prefix is followed by `min_suffixes` distinct tokens and as many distinct lengths.
    """
    return learn_templates_from_masked(
        mask_numbers(entries), min_variants, min_suffixes
    )


def mask_numbers(entries: DataFrame) -> DataFrame:
    """Replace each number in `message` with `<n>`. Masked messages are repetitive, so they compress well."""
    return entries.withColumn("message", _masked_message())


def learn_templates_from_masked(
    entries: DataFrame, min_variants: int = 3, min_suffixes: int = 8
) -> DataFrame:
    """Learn templates as in `learn_templates`, from entries already processed by `mask_numbers`."""
    messages = entries.select(col("message").alias("text")).distinct()
    tokens = regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    shapes = materialize(
        messages.select(shape_hash("text").alias("shape"), tokens.alias("words"))
    )
    while not (
        variable_positions := materialize(
            _find_variable_positions(_get_distinct_forms(shapes), min_variants)
        )
    ).isEmpty():
        shapes = materialize(
            _rewrite_shapes(shapes, variable_positions, _mask_variable_tokens())
        )

    forms = materialize(_get_distinct_forms(shapes))
    form_rewrites = _match_most_general_form(forms).join(
        _find_free_text_starts(forms, min_suffixes), "form", "full"
    )
    truncated_tokens = array_append(
        F.slice(_mask_variable_tokens(), 1, col("start")), FREE_TEXT_PLACEHOLDER
    )
    template = regexp_replace(array_join("words", " "), r"(?<=\w=) ", "")
    final_shapes = _rewrite_shapes(
        shapes, form_rewrites, coalesce(truncated_tokens, _mask_variable_tokens())
    )
    return materialize(
        final_shapes.select(
            "shape", xxhash64(template).alias("template_id"), template.alias("template")
        )
    )


def assign_templates(
    entries: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add `template_id` and `template` to every entry, learning them from the entries unless `templates` is given.

    Both are null if the message's shape is not in the given templates.
    """
    templates = learn_templates(entries) if templates is None else templates
    with_shape = entries.withColumn(
        "shape", pushdown_barrier(_masked_message())
    ).withColumn("shape", shape_hash("shape"))
    return with_shape.join(templates, "shape", "left").drop("shape")


def _masked_message() -> Column:
    return regexp_replace("message", r"\d+(?:\.\d+)*+", NUMBER_PLACEHOLDER)


def shape_hash(text: Column | str) -> Column:
    """Return a 128-bit hash of a masked message, used as a compact join key in place of the full text."""
    return struct(xxhash64(text).alias("low"), xxhash64(lit(1), text).alias("high"))


def _get_distinct_forms(shapes: DataFrame) -> DataFrame:
    """Return the distinct token lists (`words`), each with its hash (`form`) and `length`."""
    return (
        shapes.select("words")
        .distinct()
        .withColumns({"form": xxhash64("words"), "length": size("words")})
    )


def _explode_tokens(forms: DataFrame) -> DataFrame:
    """Explode each form into one row per token."""
    return forms.select("*", posexplode("words").alias("place", "word")).drop("words")


def _mask_variable_tokens() -> Column:
    return transform(
        "words",
        lambda token, pos: when(
            array_contains("blanks", pos), VARIABLE_PLACEHOLDER
        ).otherwise(token),
    )


def _rewrite_shapes(
    shapes: DataFrame, form_rewrites: DataFrame, new_tokens: Column
) -> DataFrame:
    joined = shapes.withColumn("form", xxhash64("words")).join(
        form_rewrites, "form", "left"
    )
    return joined.select("shape", new_tokens.alias("words"))


def _find_variable_positions(forms: DataFrame, min_variants: int) -> DataFrame:
    """Return the positions still to be masked in each form, as `blanks`.

    A position is variable if otherwise identical forms have at least `min_variants` distinct tokens there, or if one
    of them already masks it.
    """
    token_hashes = transform("words", lambda token, pos: xxhash64(pos, token))
    combined_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    tokens = _explode_tokens(
        forms.filter(col("length") > 1).withColumn("all_marks", combined_hash)
    ).withColumn("others", col("all_marks").bitwiseXOR(xxhash64("place", "word")))
    variable_positions = (
        tokens.groupBy("others", "place")
        .agg(
            count("*").alias("variants"),
            bool_or(col("word") == VARIABLE_PLACEHOLDER).alias("blank"),
        )
        .filter((col("variants") >= min_variants) | col("blank"))
    )
    tokens_to_mask = join_aggregate(
        tokens, variable_positions, ["others", "place"]
    ).filter(col("word") != VARIABLE_PLACEHOLDER)
    return tokens_to_mask.groupBy("form").agg(collect_list("place").alias("blanks"))


def _match_most_general_form(forms: DataFrame) -> DataFrame:
    """For each form, return the masked positions (`blanks`) of the most general form that it matches.

    Candidates are limited to the distinct masks of forms that share its length and a literal token.
    """
    is_variable = col("word") == VARIABLE_PLACEHOLDER
    masks = (
        _explode_tokens(forms.filter(array_contains("words", VARIABLE_PLACEHOLDER)))
        .groupBy("form", "length")
        .agg(
            sort_array(collect_list(when(is_variable, col("place")))).alias("blanks"),
            F.min(when(~is_variable, struct("place", "word"))).alias("first_fixed"),
        )
        .select("length", "first_fixed.*", "blanks")
        .distinct()
    )
    candidates = (
        _explode_tokens(forms)
        .join(masks, ["length", "place", "word"])
        .join(forms, ["form", "length"])
    )
    known_forms = forms.select(col("form").alias("general"))
    matches = candidates.withColumn("general", xxhash64(_mask_variable_tokens())).join(
        known_forms, "general", "left_semi"
    )
    return matches.groupBy("form").agg(
        F.max(struct(size("blanks"), "blanks"))["blanks"].alias("blanks")
    )


def _find_free_text_starts(forms: DataFrame, min_suffixes: int) -> DataFrame:
    """Return the `start` position of each form's free-text suffix, if it has one after at least two prefix tokens."""
    prefix_window = (
        Window.partitionBy("form")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hash = bit_xor(xxhash64("place", "word")).over(prefix_window)
    tokens = (
        _explode_tokens(forms)
        .withColumn("opening", prefix_hash)
        .filter(col("place") > 1)
    )
    free_text_prefixes = (
        tokens.groupBy("opening")
        .agg(least(count_distinct("word"), count_distinct("length")).alias("endings"))
        .filter(col("endings") >= min_suffixes)
    )
    return (
        join_aggregate(tokens, free_text_prefixes, ["opening"])
        .groupBy("form")
        .agg(F.min("place").alias("start"))
    )
