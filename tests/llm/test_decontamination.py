import random

import pytest

from chalkline.llm import decontamination
from chalkline.llm.decontamination import (
    compute_benchmark_overlap,
    remove_benchmark_passages,
    drop_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import generate_text

BENCHMARK_ITEM = "a b c d e f g h i j k l m"


@pytest.fixture
def benchmark(spark):
    return lambda *items: spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_set_bytes", [10**8, 4000])
def test_overlap_matches_brute_force_regardless_of_benchmark_sharding(
    documents, benchmark, max_set_bytes
):
    rng = random.Random(1)
    alphabet = ["a", "B", "é", "É", "1", " ", " ", " ", "_", "\n", " "]

    def generate_random_text(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    items = [(i, generate_random_text(rng.randrange(40))) for i in range(12)]
    items += [(2, "a a"), (100, "a a"), (None, "b b"), (20, None), (21, "?!")]
    texts = dict(
        enumerate(
            [
                None,
                "",
                f"{generate_text(rng, 100_000)} a, A",
                *(generate_random_text(200) for _ in range(200)),
            ]
        )
    )
    overlap_df = compute_benchmark_overlap(
        documents(texts), benchmark(*items), 4, max_set_bytes=max_set_bytes
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row["items"])
        for row in overlap_df.collect()
    }
    assert actual == brute_force.benchmark_overlap(texts, items, 4)


def test_drops_rows_at_five_percent_overlap_regardless_of_doc_id(documents, benchmark):
    clean = [
        (1, f"{BENCHMARK_ITEM} {'x ' * 248}"),
        (2, BENCHMARK_ITEM[2:]),
        (3, None),
        (None, "other"),
        (4, "other"),
    ]
    contaminated = [
        (5, f"{BENCHMARK_ITEM.upper()} {'x ' * 247}"),
        (None, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
    ]
    result_df = drop_contaminated(
        documents(clean + contaminated), benchmark((1, BENCHMARK_ITEM))
    )
    assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
        clean, key=str
    )


def test_removes_benchmark_passage_and_preserves_other_text(documents, benchmark):
    texts = [
        f'"Keep  This: {BENCHMARK_ITEM.replace(" ", ", ")}. And\nthis!',
        BENCHMARK_ITEM,
        " untouched ",
        None,
    ]
    rows = (
        remove_benchmark_passages(documents(texts), benchmark((1, BENCHMARK_ITEM)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        '"Keep  This: And\nthis!',
        "",
        " untouched ",
        None,
    ]
    assert [row.n_chars for row in rows] == [22, 0, 11, 0]


def test_empty_benchmark_yields_no_overlap(documents, benchmark):
    assert compute_benchmark_overlap(
        documents([BENCHMARK_ITEM]), benchmark()
    ).collect() == [(0, 13, 0, [], False)]


def test_shared_ngram_matches_once_per_document_and_lists_all_items(
    documents, benchmark
):
    items_df = benchmark(*((i, f"{BENCHMARK_ITEM} question{i}") for i in range(500)))
    docs_df = documents([f"{BENCHMARK_ITEM} text{i}" for i in range(40)])
    assert (
        decontamination._find_ngram_matches(docs_df, items_df, 13, 10**8).found.count()
        == 40
    )
    rows = compute_benchmark_overlap(docs_df, items_df).collect()
    assert [(row.n_hit, row["items"]) for row in rows] == [
        (13, sorted(map(str, range(500))))
    ] * 40
