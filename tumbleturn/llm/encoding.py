"""Encode texts as token ids, using a per-word cache to avoid repeated tokenizer calls."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tumbleturn.llm.arrays import to_list_array

# Each Python worker caches about 30 MB of words and their token ids.
REMEMBERED_WORDS = 1_000_000

# Tokenizer steps that never operate across whitespace, and those that also split on it and drop it.
_LOCAL_STEPS = (
    *({"type": name} for name in ("NFC", "NFD", "Lowercase", "StripAccents")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTING_STEPS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """Caching wrapper around a ``tokenizers`` tokenizer, built from its JSON definition.

    If the definition shows that words are encoded independently, only uncached words are
    tokenized. Otherwise, whole texts are tokenized. The token ids are the same either way.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self.word_by_word = _encodes_word_by_word(json.loads(tokenizer_json))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.word_by_word:
            return self._tokenize(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        offsets = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        return ids.flatten().to_numpy(), np.diff(offsets).astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, evicting the less used half of the cache when full."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays(
            [self._ids, to_list_array(*self._tokenize(misses))]
        )
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        if len(self._words) > REMEMBERED_WORDS:
            most_used = np.argsort(self._uses, kind="stable")[
                -(REMEMBERED_WORDS // 2) :
            ]
            self._words, self._ids = self._words.take(most_used), self._ids.take(
                most_used
            )
            self._uses = self._uses[most_used]
        return ids

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths


def _encodes_word_by_word(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return config[stage].get(sequence_key, [config[stage]]) if config[stage] else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        matches_any(first, _WORD_SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in get_steps("normalizer", "normalizers") + rest
        )
        and all(token.split() == [token] for token in added_tokens)
    )
