import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chalkline.llm.repeats import (
    deduplicate_substrings,
    deduplicate_substrings_incrementally,
)
from chalkline.llm.suffix_index import SuffixIndex
from chalkline.llm.suffix_sampling import build_suffix_array
from chalkline.workspace import shared_dir
from tests.llm import brute_force
from tests.llm.corpus import apply_random_edits, generate_text
from tests.support.plans import final_plan


def assert_removal_is_exact(documents, texts, window=100, **options):
    rows = deduplicate_substrings(documents(texts), window, **options).collect()
    actual = {row.doc_id: ([*map(tuple, row.removed)], row.kept) for row in rows}
    assert len(rows) == len(texts) and actual == brute_force.remove_repeated_spans(
        texts, window
    )
    return actual


def test_substring_deduplication_boundary_cases(documents):
    rng = random.Random(1)
    passage = generate_text(rng, 60)
    other_passage = generate_text(rng, 60, "de")
    texts = {
        5: passage,
        9: f"<{passage[:99]}>",
        10: f"[{passage[:100]}]",
        -3: other_passage[:60],
        -2: other_passage[60:120],
        11: other_passage,
        12: "a" * 100,
        13: "b" * 101,
        14: "é" * 5000,
        15: None,
        16: "",
    }
    actual = assert_removal_is_exact(documents, texts)
    assert [actual[i][0] for i in (9, 10, 11, 12, 13)] == [
        [],
        [(1, 101)],
        [],
        [],
        [(1, 101)],
    ]


@pytest.mark.parametrize(("batches", "max_family"), [(1, 10_000), (5, 2)])
def test_handles_duplicates_shared_passages_and_long_text(
    documents, batches, max_family
):
    rng = random.Random(2)
    base_text = generate_text(rng, 300, "es")
    passage = generate_text(rng, 40)
    long_text = generate_text(rng, 200_000)
    texts = [base_text] * 50 + [
        apply_random_edits(rng, base_text, 5) for _ in range(50)
    ]
    texts += [
        f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}"
        for _ in range(2500)
    ]
    texts += [long_text + long_text[2**20 - 300 : 2**20 + 300]]
    texts_by_id = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    assert_removal_is_exact(
        documents, texts_by_id, batches=batches, max_family=max_family
    )


def test_handles_short_windows_with_binary_alphabet(documents):
    rng = random.Random(3)
    texts = {i: "".join(rng.choices("ab", k=rng.randrange(60))) for i in range(300)}
    assert_removal_is_exact(documents, texts, window=14, batches=2, max_family=150)


def test_incremental_deduplication_matches_brute_force(documents):
    rng = random.Random(7)
    passages = [generate_text(rng, 50) for _ in range(40)]
    texts = {i: " ".join(rng.choices(passages, k=2)) for i in range(30)}
    batches = (
        documents({i: texts[i] for i in range(start, start + 10)})
        for start in (0, 10, 20)
    )
    results = deduplicate_substrings_incrementally(batches, capacity=20_000)
    actual = {
        row.doc_id: row.kept for result_df in results for row in result_df.collect()
    }
    assert actual == {
        i: remaining
        for i, (_, remaining) in brute_force.remove_repeated_spans(texts, 100).items()
    }


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(documents):
    text = generate_text(random.Random(4), 80)
    rows = deduplicate_substrings(
        documents([(None, text), (7, text), (7, text)]), batches=2
    ).collect()
    assert sorted((len(row.kept), row.doc_id) for row in rows) == [
        (0, None),
        *[(len(text), 7)] * 2,
    ]


def test_sparse_suffix_array_is_sorted_and_covers_each_window_once():
    text = generate_text(random.Random(5), 5000).encode()
    suffixes = build_suffix_array([(1, 0, 0, text)], 100)
    assert [*suffixes["head"]] == sorted(suffixes["head"])
    assert all(
        row["head"] in text[row["end"] - 100 : row["start"] + 100] for row in suffixes
    )
    starts = [
        start for row in suffixes for start in range(row["start"], row["end"] - 99)
    ]
    assert sorted(starts) == [*range(len(text) - 99)] and len(suffixes) < len(text) / 30


def test_index_compacts_equal_size_levels_and_scans_without_shuffle(spark, monkeypatch):
    def capture_scan_plan(*args):
        plans.append(final_plan(scan_df := original_by_shard(*args)))
        return scan_df

    plans = []
    original_by_shard = SuffixIndex._by_shard
    rng = random.Random(6)
    monkeypatch.setattr(SuffixIndex, "_by_shard", capture_scan_plan)
    texts = [generate_text(rng, 100).encode() for _ in range(4)]
    level_sizes, matched_ids = [], []
    with SuffixIndex(spark, window=100, capacity=10**7) as index:
        for doc_id, text in enumerate([*texts, texts[0]]):
            batch_df = spark.createDataFrame(
                [(doc_id, 0, text)], "doc_id long, variant int, content binary"
            )
            matched_ids.append({row.doc_id for row in index.add(batch_df).collect()})
            level_sizes.append(index.level_sizes)

    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert matched_ids == [set()] * 4 + [{0, 4}]
    assert not any("Exchange" in plan for plan in plans)
    assert not [*Path(urlparse(shared_dir(spark)).path).glob("*/suffixes")]


def test_null_id_documents_remain_distinct_on_hash_collision(spark, documents):
    passage = "a passage that both texts hold "
    texts_df = spark.range(400_000).selectExpr(
        f"concat('{passage}', md5(string(id))) AS text"
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    colliding_texts = hash_groups_df.filter("size(texts) = 2").first().texts

    rows = deduplicate_substrings(
        documents([(None, text) for text in colliding_texts]), len(passage)
    ).collect()

    assert sorted(row.kept.startswith(passage.encode()) for row in rows) == [
        False,
        True,
    ]
