import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallydesk.llm import jobs
from tallydesk.llm.line_dedup import drop_common_lines, drop_seen_lines
from tallydesk.llm.line_index import HASH_COLUMNS, LineIndex, trusting_stored_order
from tests.llm.samples import (
    ascii_lower,
    to_multiset,
    run_reference_query,
    preserves_colliding_columns,
    get_executed_plan,
    prose,
    table,
    with_colliding_columns,
)

HASH_SCHEMA = "high bigint, low bigint, doc bigint"


def reference_line_dedup(rows):
    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_reference_on_edge_cases(strained):
    rng = random.Random(1)
    notice = "All rights are reserved by the émigré publisher."
    variants = [
        notice,
        f" \t{notice}\r",
        notice.replace("All", "ALL"),
        notice.replace("é", "É"),
        f"\xa0{notice}",
    ]
    line_pool = [
        *variants,
        "😀" * 39,
        "😀" * 40,
        "short",
        "",
        *(prose(12, i) for i in range(50)),
    ]
    rows = [
        (i * 7 - 90, "\n".join(rng.choices(line_pool, k=rng.randint(1, 8))))
        for i in range(60)
    ]
    rows += [(1000 + i, "four" * 12 + "\n" + "five" * 12) for i in range(4)] * 2
    rows += [
        (1001, "other text\n" + notice),
        (None, "five" * 12),
        (2**63 - 1, notice),
        (2000, None),
        (2001, ""),
    ]
    rows += [(2002, "\n".join([notice, "stays"] * 30_000))]

    deduped_df = drop_common_lines(
        with_colliding_columns(table(strained, rows)), n_batches=5
    )
    actual = deduped_df.collect()
    assert to_multiset(
        (row.doc_id, row.text, row.n_lines, row.n_dropped) for row in actual
    ) == to_multiset(reference_line_dedup(rows))
    assert preserves_colliding_columns(actual) and "Python" not in get_executed_plan(
        deduped_df
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_query(jobs.DEDUPLICATE_LINES_SQL, sample_dir, "documents")
    assert to_multiset(jobs.deduplicate_lines(spark, str(sample_dir))) == expected
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_index_compacts_into_sorted_levels_and_inserts_each_hash_once(spark, out):
    for batch_id in range(5):
        hashes_df = table(
            spark,
            [(-n, n % 3, batch_id) for n in range(10 * batch_id + 10)],
            HASH_SCHEMA,
        )
        inserted_df = LineIndex(spark, str(out)).add(hashes_df, batch_id)
        assert to_multiset(inserted_df) == to_multiset(
            (-n, n % 3, batch_id) for n in range(10 * batch_id, 10 * batch_id + 10)
        )

    index = LineIndex(spark, str(out))
    assert [(run.first_batch, run.last_batch, run.level) for run in index.runs()] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    hashes_per_file = [
        pq.read_table(file)["high"].to_pylist()
        for file in out.glob("batches-0-3-*/*.parquet")
    ]
    assert (
        len(hashes_per_file) == 2
        and sum(map(len, hashes_per_file)) == 40
        and all(hashes == sorted(hashes) for hashes in hashes_per_file)
    )
    assert (
        get_executed_plan(
            hashes_df.join(inserted_df.hint("merge"), HASH_COLUMNS, "left_anti")
        ).count("Exchange")
        == 1
    )
    assert not spark.catalog.listTables(pattern="line_run_*")
    with pytest.raises(ValueError, match="next batch is 5"):
        index.add(hashes_df, 7)


def test_merge_join_sorts_only_new_batch_and_session_config_is_restored(spark, out):
    hashes_df = table(spark, [(-n, n % 3, 0) for n in range(40)], HASH_SCHEMA)
    run_df = LineIndex(spark, str(out)).add(hashes_df, 0)

    def count_sorts():
        return get_executed_plan(
            hashes_df.join(run_df.hint("merge"), HASH_COLUMNS, "left_anti")
        ).count("Sort [")

    with trusting_stored_order(spark):
        assert count_sorts() == 1
    assert count_sorts() == 2


def test_drops_lines_seen_in_earlier_batches_idempotently(spark, out):
    seen_line, new_line = prose(12, 1), prose(12, 2)
    index = LineIndex(spark, str(out))
    drop_seen_lines(table(spark, [(1, seen_line)]), index, 0)
    next_batch_df = table(
        spark, [(2, f"{seen_line}\n{new_line}"), (3, f"{new_line}\nend")]
    )
    for _ in range(2):
        assert to_multiset(drop_seen_lines(next_batch_df, index, 1)) == to_multiset(
            [(2, "", 2, 2), (3, f"{new_line}\nend", 2, 0)]
        )
