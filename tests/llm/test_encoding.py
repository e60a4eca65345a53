import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsift.llm.encoding import TextEncoder, Vocabulary

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x7f\x85\xa0 ᠎ 　\0'..,,Σςİ1é×Àÿµя字あ😀́",
    "'s",
    "'RE",
    "word",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|", "e"]), max_size=25
    ).map("".join),
    min_size=1,
)


@cache
def coders(name, remembered_bytes):
    vocabulary = Vocabulary.read(name)
    return (
        vocabulary.is_wordwise,
        TextEncoder(vocabulary, remembered_bytes),
        Tokenizer.from_str(vocabulary.definition),
    )


def assert_same_ids(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:], 2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("remembered_bytes", [500, 10**6])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, remembered_bytes, texts):
    is_wordwise, encoder, tokenizer = coders(name, remembered_bytes)
    assert is_wordwise
    assert_same_ids(encoder, tokenizer, texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda definition: definition["pre_tokenizer"].update(add_prefix_space=True),
        lambda definition: definition["added_tokens"][0].update(content="rare phrase"),
        lambda definition: definition["added_tokens"][0].update(rstrip=True),
        lambda definition: definition.update(
            normalizer={"type": "Strip", "strip_left": True, "strip_right": True}
        ),
    ],
)
def test_falls_back_to_full_text_when_tokenizer_crosses_word_boundaries(
    tmp_path, change
):
    definition = json.loads(Vocabulary.read("byte_bpe_50k.json").definition)
    change(definition)
    (tmp_path / "changed.json").write_text(json.dumps(definition))
    is_wordwise, encoder, tokenizer = coders(str(tmp_path / "changed.json"), 500)
    assert not is_wordwise
    assert_same_ids(encoder, tokenizer, ["", "a rare phrase, <|endoftext|> and more."])
