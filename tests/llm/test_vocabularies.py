import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sightline.llm import vocabularies
from sightline.llm.vocabularies import load_vocabulary, vocabulary_path
from tests.llm.corpus import ids_with_end, prose, tokenizer

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x85\xa0 　\x1c\x00▁Áé日🙂<.7a",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=20),
    max_size=6,
)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_distinct_word_encoding_matches_full_text_encoding(spark, name):
    vocabulary = load_vocabulary(spark, vocabulary_path(name))
    sp_model = (
        SentencePieceProcessor(model_file=vocabulary_path(name))
        if name.endswith(".model")
        else None
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(TEXTS)
    def assert_encodings_match(texts):
        actual = [
            ids
            for _, batch in vocabulary.encode(pa.array(["x", *texts])[1:])
            for ids in batch.to_pylist()
        ]
        expected = (
            (
                sp_model.encode(t)
                if sp_model
                else tokenizer(name).encode(t, add_special_tokens=False).ids
            )
            for t in texts
        )
        assert actual == list(expected)

    assert_encodings_match()


def test_batches_of_any_size_cover_every_row_once(vocabulary, monkeypatch):
    for name, size in {
        "SHARED_WORDS_BYTES": 900,
        "RESULT_BYTES": 200,
        "CALL_BYTES": 30,
    }.items():
        monkeypatch.setattr(vocabularies, name, size)
    texts = [
        prose(seed, num_words)
        for seed, num_words in enumerate([0, 5, 400, 0, 0, 9, 9, 9, 70, 0] * 3)
    ]
    actual = []
    for row_range, ids, offsets in vocabulary.encode_documents(
        pa.array(texts), end_id=0
    ):
        assert row_range.start == len(actual)
        actual += [
            ids[start:stop].tolist()
            for start, stop in zip(offsets, offsets[1:], strict=False)
        ]
    assert actual == list(map(ids_with_end, texts))
