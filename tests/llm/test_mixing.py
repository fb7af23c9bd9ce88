import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chalkline.llm.mixing import (
    build_mixed_blocks,
    build_mixed_documents,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm import brute_force
from tests.llm.corpus import generate_text


def corpus(words_per_source: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(1)
    sources = [
        source
        for source, n_words in words_per_source.items()
        for _ in range(n_words // 20)
    ]
    return [
        (i, generate_text(rng, 20), "en", source) for i, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(documents):
    rows = corpus({"B": 200, "a": 4000, "é": 1500, None: 4300}) + [
        (900, None, "en", "😀")
    ]
    # The weights are B 3, a 1, é 2, 😀 3 and null 1. The first pass caps B and 😀, the second é.
    planned = plan_mix(
        documents(rows), round_robin_weights([3, 1, 2])
    ).documents.collect()

    targets = {row.source: row.target for row in planned}
    assert targets == pytest.approx(
        {"B": 400, "a": 5800, "é": 3000, "😀": 0, None: 5800}
    )
    for source, target in targets.items():
        assert sum(row.taken for row in planned if row.source == source) == round(
            target
        )
    assert len(planned) == len(rows) and all(
        row.taken <= 2 * row.size for row in planned
    )


def test_blocks_are_full_and_every_schedule_prefix_preserves_source_shares(documents):
    docs_df = documents(corpus({"a": 6000, "b": 6000, "c": 6000, "unlisted": 2000}))
    shares = {"a": 0.5, "b": 0.3, "c": 0.2}
    mix = plan_mix(docs_df, weights_by_name(shares), total_share=1.0, block_words=50)
    schedule = mix.schedule.orderBy("slot", "epoch", "entry").collect()

    word_counts = Counter()
    for row in schedule:
        word_counts[row.slot, row.source] += row.words
    assert (
        set(word_counts.values()) == {50}
        and len({slot for slot, _ in word_counts}) == len(word_counts) == 400
    )
    block_counts = Counter()
    for _, source in word_counts:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * block_counts.total()) < 3
            for name, share in shares.items()
        )
    doc_ids = [row.doc_id for row in schedule if row.source == "c"]
    assert doc_ids != sorted(doc_ids)

    repartitioned_mix = plan_mix(
        docs_df.repartition(5), weights_by_name(shares), total_share=1.0, block_words=50
    )
    assert (
        repartitioned_mix.schedule.orderBy("slot", "epoch", "entry").collect()
        == schedule
    )


def test_mixed_documents_match_planned_word_counts(documents):
    rng = random.Random(2)
    duplicate = generate_text(rng, 100)
    long_text = generate_text(rng, 50_001)
    rows = [
        (1, duplicate),
        (1, duplicate),
        (None, duplicate),
        (1, generate_text(rng, 100)),
        (2, None),
        (3, " "),
        (4, long_text),
    ]
    docs_df = documents(rows)
    mixed_rows = build_mixed_documents(
        docs_df, plan_mix(docs_df, round_robin_weights([1]))
    ).collect()

    assert sum(row.taken for row in mixed_rows) == 75_602
    assert sorted(str(row.doc_id) for row in mixed_rows if row.epoch == 0) == [
        "1",
        "1",
        "1",
        "4",
        "None",
    ]
    for row in mixed_rows:
        assert len(brute_force.words(row.text)) == row.taken and row.n_chars == len(
            row.text
        )
        assert any(
            doc_id == row.doc_id and text.startswith(row.text) for doc_id, text in rows
        )


def test_duplicate_rows_with_skewed_key_join_one_to_one(spark):
    docs_df = spark.range(120_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "'two words' AS text",
        "'web' AS source",
        "id AS mark",
    )
    mixed_df = build_mixed_documents(
        docs_df, plan_mix(docs_df, round_robin_weights([1]))
    )
    epochs_df = mixed_df.groupBy("mark").agg(
        F.sort_array(F.collect_list("epoch")).alias("epochs")
    )
    assert sorted(epochs_df.groupBy("epochs").count().collect()) == [
        ([0], 60_000),
        ([0, 1], 60_000),
    ]


def test_blocks_in_slot_order_reconstruct_each_document_once_per_epoch(documents):
    rows = corpus({"a": 200, "b": 200})
    docs_df = documents(rows)
    mix = plan_mix(docs_df, round_robin_weights([1]), total_share=2.0, block_words=16)
    blocks = build_mixed_blocks(docs_df, mix).orderBy("slot").collect()

    assert [block.words for block in blocks] == [16] * 50
    passages = [passage for block in blocks for passage in block.passages]
    for doc_id, text, *_ in rows:
        assert (
            "".join(passage.text for passage in passages if passage.doc_id == doc_id)
            == 2 * text
        )
