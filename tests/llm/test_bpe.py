import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, prose, table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_tuples,
)
from tillroll.llm import bpe
from tillroll.llm.queries import TOKENIZER_FILE
from tillroll.session import overridden

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)
TEXT_FRAGMENTS = [
    *" \t\n\v\f\r\x1c\x85\u00a0\u2003\u0301\u0338aeÉΣİ中9'.<",
    "'s",
    "'LL",
    "<|endoftext|>",
    "\U0001f600",
]


@pytest.mark.parametrize("head_bytes", [0, 3_000, 2**20])
def test_encode_and_decode_match_reference_tokenizer_for_any_head_size(
    spark, head_bytes
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 50, lang) for lang in SYLLABLES for seed in range(20)),
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(300)),
        prose(1, 250_000),
        "z" * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[7]),
        (None, texts[7]),
        (None, texts[8]),
        (7, texts[9]),
    ]
    ids = [
        TOKENIZER.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    decoded = [
        TOKENIZER.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]
    expected = list(zip((doc_id for doc_id, _ in rows), ids, decoded))
    with overridden(spark, LARGE_SCALE_CONF):
        encoded = bpe.encode(
            table(spark, "documents", rows), PATH, head_bytes=head_bytes
        )
        assert_same_rows(
            collect_tuples(encoded.select("*", bpe.decode("ids", PATH))), expected
        )


def test_joins_are_salted_for_heavily_duplicated_row_with_oversized_word(
    spark, monkeypatch
):
    plans, original_join = [], bpe.salted_join

    def spy_salted_join(*args, **kwargs):
        joined = original_join(*args, **kwargs)
        plans.append(get_executed_plan(joined))
        return joined

    monkeypatch.setattr(bpe, "salted_join", spy_salted_join)
    texts = [f"see {'qz' * 600} here", prose(1)]
    docs = table(spark, "documents", [(0, texts[0])] * 2_000 + [(1, texts[1])])
    with overridden(spark, LARGE_SCALE_CONF):
        actual = collect_tuples(
            bpe.encode(docs, PATH, waves=1, rows_per_task=500)
            .groupBy("doc_id", "ids")
            .count()
        )
    ids = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert sorted(actual) == [(0, ids[0], 2_000), (1, ids[1], 1)]
    assert ["_salt" in plan for plan in plans] == [True, True]


def test_decode_skips_null_and_unknown_ids(spark):
    hello_id = TOKENIZER.token_to_id("hello</w>")
    encoded = spark.createDataFrame(
        [([hello_id, None, 10**6, -1, hello_id],), (None,), ([],)], "ids array<int>"
    )
    assert collect_tuples(encoded.select(bpe.decode("ids", PATH))) == [
        ("hello</w> hello</w>",),
        ("",),
        ("",),
    ]


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="drops white space"):
        bpe.encode(
            table(spark, "documents", []),
            PATH.replace(TOKENIZER_FILE, "byte_bpe_50k.json"),
        )
