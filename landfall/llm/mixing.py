"""Mix sources to target weights in blocks with a fixed word count, using only DataFrame operations.

1. Each source's documents are concatenated in pseudorandom order, and the resulting stream is split into blocks.
2. The number of slots each source fills is sampled for every output shard. The distribution is multinomial,
   conditioned on the per-source totals, so sampling noise cannot make a source miss its target or exceed its cap.
3. Each source's slots are numbered consecutively across shards. Each *epoch* (one pass over the source) maps these
   indices through its own pseudorandom permutation.
4. Slots are joined to blocks by index.

Planning uses only word counts. Texts are shuffled only when requested.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.batches import digest
from landfall.llm.ordering import get_shuffle_partitions, with_running_total
from landfall.llm.texts import WHITESPACE_CHARS
from landfall.sources.scratch import materialize

_DRAWS_PER_ROW = 4096
_SWAP_ROUNDS = 48


class SourceMixture:
    """A weighted mixture of documents, grouped by a string ``source`` column.

    ``weight`` is evaluated on a table with one row per ``source`` and its ``source_size`` in words, for example
    ``F.sqrt("source_size")``. A total of ``budget`` times the corpus word count is allocated by weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed to the other sources.

    Null is treated as a regular source. Sources without a positive weight and null or blank texts contribute nothing.
    Duplicate rows are separate documents. Output is deterministic for given rows and seed, and empty for empty input.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        budget: float = 1.0,
        max_epochs: float = 4.0,
        block_words: int = 1024,
        shard_blocks: int = 1024,
        seed: int = 0,
    ):
        if min(budget, max_epochs, block_words, shard_blocks) <= 0:
            raise ValueError(
                "the budget, the epochs and the sizes of blocks and shards must be positive"
            )
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = seed
        row_key = digest(
            F.concat_ws("", F.to_json(F.struct("doc_id", "source")), "text")
        ).alias("key")
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(f"[^{WHITESPACE_CHARS}]+")), F.lit(0)
        ).cast("bigint")
        stream_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
        self._rows = docs.select(row_key, F.struct("*").alias("row"))
        self._sizes = materialize(
            docs.select(
                row_key,
                "doc_id",
                "source",
                stream_key.alias("stream"),
                word_count.alias("size"),
            ),
            "mix-sizes",
        )
        sources = self._sizes.groupBy("stream", "source").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = materialize(
            _with_targets(sources, weight, budget, max_epochs), "mix-sources"
        )

    def slots(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot``, with the assigned source ``stream``, ``block`` and ``epoch``.

        A slot uses the first ``length`` words of its block. Only a source's last slot can truncate its block.
        """
        block_words = self._block_words
        sources = self._sources.selectExpr(
            "stream", "source_size", "floor(target) AS wanted"
        ).filter("wanted > 0")
        sources = sources.withColumn(
            "per_epoch", F.expr(f"(source_size + {block_words - 1}) DIV {block_words}")
        )
        quota = F.expr(
            f"wanted DIV source_size * per_epoch + (wanted % source_size + {block_words - 1}) DIV {block_words}"
        )
        counts = _sample_slot_counts(
            sources.select("stream", quota.alias("quota")),
            self._shard_blocks,
            self._seed,
        )

        last_draw = (
            F.sum("count").over(Window.partitionBy("stream").orderBy("shard")) - 1
        )
        draw_ranges = (
            counts.withColumn("last", last_draw)
            .join(sources, "stream")
            .repartition(get_shuffle_partitions(counts), "shard")
        )
        draws = draw_ranges.withColumn(
            "draw", F.expr("explode(sequence(last - count + 1, last))")
        )
        draws = draws.selectExpr(
            "*", "draw DIV per_epoch AS epoch", "draw % per_epoch AS index"
        )

        # A stream's trailing partial block is excluded from the permutation and comes last in each epoch.
        n_full_blocks = F.expr(f"source_size DIV {block_words}")
        index = F.col("index")
        permuted_index = permute(
            index, n_full_blocks, F.xxhash64(F.lit(self._seed), "stream", "epoch")
        )
        sort_key = F.xxhash64("draw", "stream", F.lit(self._seed))
        shard_window = Window.partitionBy("shard").orderBy(sort_key, "stream", "draw")
        return draws.select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "stream",
            "epoch",
            F.when(index < n_full_blocks, permuted_index)
            .otherwise(index)
            .alias("block"),
            F.expr(
                f"least({block_words}, least(source_size, wanted - epoch * source_size) - index * {block_words}) AS length"
            ),
        )

    def pieces(self) -> DataFrame:
        """Return one row per document and slot, with the word range [``start``, ``end``) and its slot ``offset``."""
        block_words = self._block_words
        doc_offsets = with_running_total(
            self._sizes.filter("size > 0"),
            "first",
            ["stream"],
            F.col("size"),
            self._seed,
        )
        overlapping_blocks = F.expr(
            f"explode(sequence(first DIV {block_words}, (first + size - 1) DIV {block_words}))"
        )
        # Force a sort-merge join: Spark would estimate the slots' size from the rows before explode and broadcast them.
        joined = doc_offsets.withColumn("block", overlapping_blocks).join(
            self.slots().hint("merge"), ["stream", "block"], "left"
        )
        start = f"greatest(block * {block_words} - first, 0)"
        offset = f"greatest(first - block * {block_words}, 0)"
        end = f"greatest({start}, least(block * {block_words} + coalesce(length, 0) - first, size))"
        return joined.selectExpr(
            "*", f"{start} AS start", f"{end} AS end", f"{offset} AS offset"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size`` and words ``taken``, and its source's ``source_size`` and ``target``."""
        nonempty_docs = (
            self.pieces()
            .groupBy("doc_id", "size", "stream", "first")
            .agg(F.expr("sum(end - start) AS taken"))
        )
        empty_docs = self._sizes.filter("size = 0").selectExpr(
            "doc_id", "size", "stream", "size AS taken"
        )
        usage = (
            nonempty_docs.drop("first")
            .unionByName(empty_docs)
            .join(self._sources, "stream")
        )
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def passages(self) -> DataFrame:
        """Return the mixture as documents: one row per epoch and contiguous sampled span, with ``text`` sliced to it."""
        grouped_pieces = (
            self.pieces().filter("start < end").groupBy("key", "first", "epoch", "size")
        )
        spans = grouped_pieces.agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
        merged_spans = spans.selectExpr(
            "key",
            "first",
            "size",
            "inline(arrays_zip(sort_array(array_except(starts, ends)), sort_array(array_except(ends, starts))))"
            " AS (start, end)",
        )
        return (
            self._with_texts(merged_spans)
            .select(F.col("row").withField("text", F.col("text")).alias("row"))
            .select("row.*")
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as training blocks: ``shard``, ``slot``, ``source``, ``length`` and ordered ``texts``."""
        slots = self._with_texts(self.pieces().filter("start < end")).groupBy(
            "shard", "slot", "source", "length"
        )
        return slots.agg(
            F.sort_array(F.collect_list(F.struct("offset", "text")))["text"].alias(
                "texts"
            )
        )

    def _with_texts(self, spans: DataFrame) -> DataFrame:
        """Join each span to its document ``row`` and extract its ``text``, preserving whitespace."""
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        spans_by_doc = spans.groupBy("key", "first").agg(
            F.collect_list(F.struct("*")).alias("spans")
        )
        joined = spans_by_doc.join(
            self._rows.withColumn("copy", row_number).filter("copy = 1"), "key"
        )

        def is_partial(span: Column) -> Column:
            return span["end"] - span["start"] < span["size"]

        def extract_span_texts(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                span_words = F.slice(
                    words,
                    (span["start"] + 1).cast("int"),
                    (span["end"] - span["start"]).cast("int"),
                )
                text = F.when(is_partial(span), F.array_join(span_words, "")).otherwise(
                    F.col("row.text")
                )
                return span.withField("text", text)

            return F.transform("spans", with_text)

        # Wrap the words in a single-element array so Spark tokenizes once per document, not once per span.
        words = F.when(
            F.exists("spans", is_partial),
            F.regexp_extract_all(
                "row.text", F.lit(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"), 0
            ),
        )
        updated_columns = {
            "spans": F.transform(F.array(words), extract_span_texts)[0],
            "row": F.col("row").withField("text", F.lit("")),
        }
        return joined.withColumns(updated_columns).select("row", F.inline("spans"))


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the keyed swap-or-not permutation of ``0 .. size - 1`` (Hoang et al., 2012)."""

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - value, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _with_targets(
    sources: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps (water-filling).

    Sort the sources by when they reach their caps. For each source, assume all earlier ones are capped and divide the
    remaining budget by the remaining weight. The maximum of these levels is the one that exhausts the budget.
    """
    sources = sources.withColumn(
        "weight", F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    )
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    cap_window = Window.orderBy(F.try_divide(cap, "weight"), "stream")
    total_words = F.sum("source_size").over(
        cap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    capped_words = F.sum(cap).over(cap_window) - cap
    remaining_weight = F.sum("weight").over(
        Window.orderBy(F.try_divide(cap, "weight").desc(), F.desc("stream"))
    )
    levels = sources.withColumn(
        "level",
        F.try_divide(total_words * float(budget) - capped_words, remaining_weight),
    )
    max_level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.select(
        "stream",
        "source",
        "source_size",
        F.least(cap, max_level * F.col("weight")).alias("target"),
    )


def _sample_slot_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the ``count`` of slots that each ``stream`` fills in each ``shard``.

    Independent draws conditioned on per-source totals are equivalent to a uniformly random permutation of those draws.
    Each quota is therefore exploded into one row per draw, and the rows are randomly ordered and counted per shard.
    """
    chunks = quotas.withColumn(
        "lot", F.expr(f"explode(sequence(0, quota - 1, {_DRAWS_PER_ROW}))")
    )
    draws = chunks.repartition(
        get_shuffle_partitions(chunks), "stream", "lot"
    ).selectExpr(
        "stream",
        f"explode(sequence(lot, least(lot + {_DRAWS_PER_ROW}, quota) - 1)) AS ticket",
    )
    shuffled_draws = with_running_total(draws, "position", [], F.lit(1), seed)
    return shuffled_draws.groupBy(
        F.expr(f"position DIV {shard_blocks}").alias("shard"), "stream"
    ).count()
