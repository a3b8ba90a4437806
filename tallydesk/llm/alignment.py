"""Cross-tokenizer corpus alignment, for distillation between models with different vocabularies.

See `token_links` for the definitions of groups, links and pairs. A corpus has more links than words, so links are
never materialized as rows. They are counted with an external merge sort, using the runs from `pair_runs`:

1. Tasks link blocks of documents and spill each block's records as zstd runs, partitioned by a radix digit of the
   B id.
2. Heap merges sum each partition's runs. A partition is split into *lanes* (subpartitions) according to its size in
   bytes, and the lanes are merged in a tree, so skew from the most common token doesn't overload a task.
3. The merged counts are propagated back down the same tree. They are in B-major order, which gives each B id's
   maximum count. Each lane streams its runs against them and emits per-document contributions for every block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydesk.llm import lexicon, pair_runs
from tallydesk.llm.frames import stored
from tallydesk.llm.pair_runs import PairCounts
from tallydesk.llm.streams import map_rows
from tallydesk.llm.text import whole_text
from tallydesk.llm.token_links import TokenLinker
from tallydesk.session import get_shuffle_partitions

DEFAULT_BYTE_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_LANE_KEYS = ["digit", "lane"]


@dataclass(frozen=True)
class SpillConfig:
    """Tuning parameters for spilling and merging. None of them affect the results."""

    block_bytes: int = (
        2 << 20
    )  # bytes of text per block; a task sorts one block's records at a time
    radix_bits: int = 5  # low bits of the B id used as the partition key, at most 16
    lane_bytes: int = 32 << 20  # target bytes of runs per task
    fan_in: int = (
        128  # maximum runs per heap merge and child lanes per parent lane; at least 2
    )


class Alignment:
    """Token groups and links for each full text, with corpus-wide pair counts.

    A text has no tokens if it is null or empty, or if either tokenizer's tokens don't reconstruct it. Special token
    strings are treated as plain text. Even very long texts are aligned in a single task. Null and duplicate ids are
    passed through, duplicate rows are each counted, other columns are ignored, and empty input produces no
    documents or pairs.

    `groups_as` transforms a document's groups before they are stored, since as text they are several times the
    document's size. The tokenizer files use the `tokenizers` and `sentencepiece` formats and are read from
    `$TOKENIZER_DIR` by default.
    """

    def __init__(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        *,
        byte_tokenizer_path: str | None = None,
        piece_model_path: str | None = None,
        groups_as: Callable[[Column], Column] = lambda groups: groups,
        spilling: SpillConfig = SpillConfig(),
    ):
        self._spark = docs.sparkSession
        self._id_column = id_column
        self._fan_in = spilling.fan_in
        tokenizer_json = lexicon.read_tokenizer_file(
            byte_tokenizer_path, DEFAULT_BYTE_TOKENIZER
        )
        piece_model = lexicon.read_tokenizer_file(piece_model_path, DEFAULT_PIECE_MODEL)
        self._n_a_ids = (
            max(lexicon.load_tokenizer(tokenizer_json).get_vocab().values()) + 1
        )

        input_df = docs.select(
            F.col(id_column).alias("id"), whole_text(text_column).alias("text")
        )
        schema = StructType.fromDDL(
            f"""block bigint, place int, id {input_df.dtypes[0][1]}, {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)},
            groups string, digit int, tallies binary, postings binary, n_bytes bigint"""
        )
        linker = lexicon.WorkerResource(
            self._spark, TokenLinker, tokenizer_json, piece_model
        )
        link_partition = partial(
            _link_and_spill,
            linker=linker,
            spilling=spilling,
            schema=to_arrow_schema(schema),
        )
        spilled_df = stored(
            input_df.mapInArrow(link_partition, schema).withColumn(
                "groups", groups_as(F.col("groups"))
            )
        )
        self._documents = spilled_df.where("place IS NOT NULL")
        runs_df = spilled_df.where("digit IS NOT NULL")

        bytes_by_digit = dict(runs_df.groupBy("digit").agg(F.sum("n_bytes")).collect())
        self._n_lanes = [
            -(-bytes_by_digit.get(digit, 0) // spilling.lane_bytes)
            for digit in range(1 << spilling.radix_bits)
        ]
        self._runs = runs_df.withColumn(
            "lane", F.pmod(F.xxhash64("block"), self._lanes_at(1))
        )
        self._tallies = stored(self._merged_up())

    def documents(self) -> DataFrame:
        """Return one row per input row with its id, token counts `n_a` and `n_b`, `n_groups` and `n_links`.

        There are three more columns. `n_best` is the number of links whose pair is the most frequent for its B id,
        including ties. `count_sum` is the sum of corpus-wide pair counts over the document's links. `groups` lists
        the token ids as `a1,a2|b1;a3|b2,b3`, and is empty if there are no tokens.
        """
        runs_df = self._runs.select(*_LANE_KEYS, "block", "tallies", "postings")
        runs_and_counts_df = runs_df.unionByName(
            self._dealt_down(), allowMissingColumns=True
        )
        # A lane's merged counts have a null block, so they sort before its runs.
        by_lane_df = self._by_lane(runs_and_counts_df, 1).sortWithinPartitions(
            *_LANE_KEYS, "block"
        )
        contributions_df = map_rows(
            by_lane_df,
            partial(_compute_contributions, n_a_ids=self._n_a_ids),
            "block bigint, gains binary",
        )
        by_block_df = contributions_df.repartition("block").sortWithinPartitions(
            "block"
        )
        totals_df = map_rows(
            by_block_df,
            _sum_block_contributions,
            "block bigint, place int, n_best bigint, count_sum bigint",
        )
        return self._documents.join(totals_df, ["block", "place"], "left").select(
            F.col("id").alias(self._id_column),
            *_COUNT_COLUMNS,
            *[F.zeroifnull(name).alias(name) for name in ("n_best", "count_sum")],
            "groups",
        )

    def pairs(self) -> DataFrame:
        """Return each linked (`a_id`, `b_id`) pair with its `n_links`. The `is_best` rows map vocabulary B to A."""
        emit_counts = partial(_emit_pair_counts, n_a_ids=self._n_a_ids)
        return self._tallies.mapInArrow(
            emit_counts, "a_id bigint, b_id bigint, n_links bigint, is_best boolean"
        )

    @property
    def _spans(self) -> list[int]:
        """Number of leaf lanes covered by one lane at each level of the merge tree, from the bottom up."""
        spans = [1]
        while spans[-1] < max(self._n_lanes):
            spans.append(spans[-1] * self._fan_in)
        return spans

    def _lanes_at(self, span: int) -> Column:
        return F.expr(
            f"array({', '.join(str(-(-n_lanes // span)) for n_lanes in self._n_lanes)})[digit]"
        )

    def _by_lane(self, rows: DataFrame, span: int) -> DataFrame:
        return rows.repartition(
            max(get_shuffle_partitions(self._spark), sum(self._n_lanes) // span),
            *_LANE_KEYS,
        )

    def _merged_up(self) -> DataFrame:
        tallies_df = self._runs.select(*_LANE_KEYS, "tallies")
        for span in self._spans:
            by_lane_df = self._by_lane(tallies_df, span).sortWithinPartitions(
                *_LANE_KEYS
            )
            tallies_df = map_rows(
                by_lane_df,
                partial(_merge_lanes, fan_in=self._fan_in),
                "digit int, lane bigint, tallies binary",
            )
        return tallies_df

    def _dealt_down(self) -> DataFrame:
        tallies_df, fan_in = self._tallies, self._fan_in
        for span in reversed(self._spans[1:]):
            child_lane = F.explode(
                F.sequence(F.col("lane") * fan_in, F.col("lane") * fan_in + fan_in - 1)
            )
            replicated_df = self._by_lane(tallies_df, span).withColumn(
                "lane", child_lane
            )
            tallies_df = replicated_df.where(
                F.col("lane") < self._lanes_at(span // fan_in)
            )
        return tallies_df


def _link_and_spill(
    batches: Iterator[pa.RecordBatch],
    linker: lexicon.WorkerResource[TokenLinker],
    spilling: SpillConfig,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Link the tokens in each block, emitting one row per document and one per spilled run."""

    def build_batch(block_id: int, n_rows: int, **columns: object) -> pa.RecordBatch:
        columns["block"] = np.full(n_rows, block_id)
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
            schema,
        )

    blocks = lexicon.rebatch_by_text_size(
        batches, spilling.block_bytes, pair_runs.MAX_DOCUMENTS
    )
    for block_id, docs in enumerate(blocks, TaskContext.get().partitionId() << 32):
        links = linker.get().link(docs["text"])
        yield build_batch(
            block_id,
            len(docs),
            place=np.arange(len(docs)),
            id=docs["id"],
            **links._asdict(),
        )
        if runs := list(
            pair_runs.spill_runs(
                links.pairs, links.n_links, linker.get().n_a_ids, spilling.radix_bits
            )
        ):
            n_bytes = [len(run.tallies) + len(run.postings) for run in runs]
            yield build_batch(
                block_id,
                len(runs),
                n_bytes=n_bytes,
                **dict(zip(pair_runs.SpillRun._fields, zip(*runs))),
            )


def _merge_lanes(
    rows: Iterator[tuple], fan_in: int
) -> Iterator[tuple[int, int, bytes]]:
    """Merge each lane's tallies into one row, keyed by its parent lane in the merge tree."""
    for (digit, lane), lane_rows in groupby(rows, itemgetter(0, 1)):
        yield digit, lane // fan_in, pair_runs.merge_tallies(
            map(itemgetter(2), lane_rows), fan_in
        )


def _compute_contributions(
    rows: Iterator[tuple], n_a_ids: int
) -> Iterator[tuple[int, bytes]]:
    for _, _, block_id, tallies, postings in rows:
        if block_id is None:
            counts = PairCounts.from_tallies(tallies, n_a_ids)
        else:
            yield block_id, counts.contribution(tallies, postings)


def _sum_block_contributions(
    rows: Iterator[tuple],
) -> Iterator[tuple[int, int, int, int]]:
    for block_id, block_rows in groupby(rows, itemgetter(0)):
        for doc_index, totals in enumerate(
            pair_runs.sum_contributions(map(itemgetter(1), block_rows)).T.tolist()
        ):
            yield block_id, doc_index, *totals


def _emit_pair_counts(
    batches: Iterator[pa.RecordBatch], n_a_ids: int
) -> Iterator[pa.RecordBatch]:
    for tallies in (tallies for batch in batches for tallies in batch["tallies"]):
        pairs, counts, is_best = PairCounts.from_tallies(tallies.as_py(), n_a_ids)
        b_ids, a_ids = np.divmod(pairs, n_a_ids)
        yield pa.record_batch(
            {"a_id": a_ids, "b_id": b_ids, "n_links": counts, "is_best": is_best}
        )
