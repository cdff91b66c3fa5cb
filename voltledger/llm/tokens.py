"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from voltledger.errors import VoltledgerError
from voltledger.llm.batches import lengths_to_offsets, pack_runs, unpack_runs
from voltledger.tasks import register_pickle_by_value

ID_TYPE = "<u4"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_FRAGMENTS_PER_BATCH = 1000
_MAX_CACHED_FRAGMENTS = 600_000

register_pickle_by_value(__name__)


def read_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The contents are serialized with the tasks, so executors do not need access to the file.
    """
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise VoltledgerError(
            f"name the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name).read_text(encoding="utf-8")


class BatchEncoder:
    """Caching encoder that matches whole-text tokenization, without adding special tokens.

    A byte-level tokenizer never merges across certain boundaries, such as the end of a word. Texts
    are split at those boundaries, and each fragment's token ids are cached within the task. For
    any other kind of tokenizer, texts are not split.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_token_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._may_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not set(added_token_chars) & set(" \n.,")
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Texts must be non-null."""
        if (
            len(self._known) > _MAX_CACHED_FRAGMENTS
            or self._known.nbytes > 32 * _MAX_CACHED_FRAGMENTS
        ):
            self._forget()
        data, sizes = unpack_runs(texts, "u1")
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _find_safe_split_points(data)
        is_boundary[lengths_to_offsets(sizes)] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pa.concat_arrays(
            [self._known, pack_runs(data, np.diff(boundaries))]
        )
        dict_encoded = fragments.dictionary_encode()
        fragment_indices = dict_encoded.indices[len(self._known) :]
        self._learn(dict_encoded.dictionary)
        ids, lengths = unpack_runs(self._ids.take(fragment_indices), ID_TYPE)
        return ids, np.diff(
            lengths_to_offsets(lengths)[
                np.searchsorted(boundaries, lengths_to_offsets(sizes))
            ]
        )

    def _forget(self) -> None:
        self._known = self._ids = pa.array([], pa.binary())

    def _learn(self, fragments: pa.Array) -> None:
        id_arrays = [self._ids]
        for start in range(len(self._known), len(fragments), _FRAGMENTS_PER_BATCH):
            batch = fragments[start : start + _FRAGMENTS_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            batch = [fragment.decode(errors="replace") for fragment in batch]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            id_arrays.append(pack_runs(np.array(encoded.ids, ID_TYPE), lengths))
        self._known, self._ids = fragments, pa.concat_arrays(id_arrays)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` of bytes that the byte-level regex always splits before.

    The regex splits before whitespace that follows a visible character, and before a period or
    comma that follows a letter. Outside ASCII, only characters with a UTF-8 lead byte from C3 to DF
    are known to be visible.
    """
    previous, current = data[:-1], data[1:]
    is_visible = (previous > 0x20) & (previous < 0x7F)
    is_visible[1:] |= (previous[:-1] >= 0xC3) & (previous[:-1] <= 0xDF)
    is_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return is_visible & is_whitespace | is_letter & is_punctuation
