"""Column expressions that find regex matches and their positions without a Python UDF or a shuffle.

A span is a struct of `kind`, `start`, `end` and `score`. Positions are zero-based code point offsets, and `end` is
exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUM_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match is a struct of `value`, `start` and, if `context` is nonzero, up to that many characters `before` and
    `after` it. All fields are derived from the matches and the gaps between them, because searching or slicing a long
    text once per match would take quadratic time.
    """
    context_len = F.lit(context)

    def build_context(values: Column, gaps: Column, i: Column) -> list[Column]:
        """Build `before` and `after` for match `i`, adding adjacent matches and gaps until each is long enough."""

        def extend_left(acc: Column, j: Column) -> Column:
            extended = F.right(
                F.concat(
                    F.right(gaps[j], context_len), F.right(values[j], context_len), acc
                ),
                context_len,
            )
            return F.when((j >= 0) & (F.length(acc) < context_len), extended).otherwise(
                acc
            )

        def extend_right(acc: Column, j: Column) -> Column:
            extended = F.left(
                F.concat(
                    acc,
                    F.left(values[j], context_len),
                    F.left(gaps[j + 1], context_len),
                ),
                context_len,
            )
            return F.when(
                (j < F.size(values)) & (F.length(acc) < context_len), extended
            ).otherwise(acc)

        left_indices = F.sequence(i - 1, F.greatest(i - context_len, F.lit(-1)))
        right_indices = F.sequence(i + 1, F.least(i + context_len, F.size(values)))
        return [
            F.aggregate(left_indices, F.right(gaps[i], context_len), extend_left).alias(
                "before"
            ),
            F.aggregate(
                right_indices, F.left(gaps[i + 1], context_len), extend_right
            ).alias("after"),
        ]

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            context_fields = build_context(values, gaps, i) if context else []
            return F.struct(
                values[i].alias("value"),
                (end - F.length(values[i])).alias("start"),
                *context_fields
            )

        return F.transform(
            _cumulative_sums(
                F.transform(values, lambda x, i: F.length(gaps[i]) + F.length(x))
            ),
            build_match,
        )

    def locate_if_nonempty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_nonempty)


def _cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array. Each append copies the array, so long ones are summed in chunks."""

    def scan_from_zero(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, x: F.array_append(acc, _last_element(acc) + x),
        )

    def scan_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_CHUNK_SIZE))
        return F.transform(
            starts,
            lambda start: scan_from_zero(F.slice(values, start, _SUM_CHUNK_SIZE)),
        )

    def merge_chunks(chunks: Column) -> Column:
        offsets = F.slice(
            scan_from_zero(F.transform(chunks, _last_element)), 1, F.size(chunks)
        )
        return F.flatten(F.zip_with(chunks, offsets, add_offset))

    def add_offset(sums: Column, offset: Column) -> Column:
        return F.transform(F.slice(sums, 2, _SUM_CHUNK_SIZE), lambda x: x + offset)

    return let(let(numbers, scan_chunks), merge_chunks)


def _last_element(values: Column) -> Column:
    return F.element_at(values, -1)


def find_spans(
    text: Column,
    kind: str,
    pattern: str,
    score_fn: Callable[[Column], Column],
    context: int = 0,
) -> Column:
    """Return a span for each match from `find_matches` that has a non-null score."""

    def build_span(match: Column) -> Column:
        start = match["start"]
        end = match["start"] + F.length(match["value"])
        score = score_fn(match).cast("double")
        return F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            score.alias("score"),
        )

    return F.filter(
        F.transform(find_matches(text, pattern, context), build_span),
        lambda span: span["score"].isNotNull(),
    )


def concat_and_sort_spans(span_lists: Sequence[Column]) -> Column:
    """Concatenate the span arrays and sort by `start`, breaking ties by input order."""
    keyed_spans = F.transform(
        F.concat(*span_lists),
        lambda span, i: F.struct(
            span["start"].alias("start"), i.alias("i"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
