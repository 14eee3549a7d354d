"""Byte-pair encoding and decoding, with words split at boundaries that no merge can cross.

If two bytes are never adjacent within any vocabulary token, no merge can join them. The text can be
safely split there, and the fragments merged independently and concatenated. Fragments are short, so
all distinct fragments of a sub-batch are merged in a few vectorized operations. The rare fragment
that is still unfinished after many rounds falls back to a heap-based merge.

Vocabularies are `tokenizer.json` files of byte-level BPE models. The `tokenizers` library supplies
only the file's normalizer and pre-tokenizer, so that its Unicode tables apply.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkline.llm.batches import (
    SUB_BATCH_BYTES,
    iter_bounded_slices,
    broadcast_model,
    limit_arrow_batch_size,
    counts_to_offsets,
    release_memory,
)

_SUB_BATCH_TOKENS = 1 << 19
# Limits of the per-task token id cache: the entry count at which it stops growing, and the maximum chunk size in bytes.
_CACHED_CHUNKS, _LONGEST_CACHED = 150_000, 64
# Exclusive upper bound on the code points of byte-level symbols.
_SYMBOL_CODES = 324
# Typical words are fully merged in far fewer rounds than this.
_VECTORIZED_ROUNDS = 64

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)

_SMALL_LETTERS, _MARKS = (
    "abcdefghijklmnopqrstuvwxyzßàáâäçèéêëíîïñóôöùúûü",
    ".,;:!?#$%&*)",
)
_PLAIN_CHUNK = re.compile(
    rf"([ \n]*[{_SMALL_LETTERS}{_SMALL_LETTERS.upper()}])([{_SMALL_LETTERS}]++)([{_MARKS}]*)"
)
_PLAIN_SAMPLES = [
    (prefix, _SMALL_LETTERS, mark)
    for prefix in ("a", " É", "\nA")
    for mark in ("", *_MARKS)
]

# Row slices of a batch, each paired with its output columns.
ConvertedBatches = Iterator[tuple[slice, list[pa.Array]]]


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Printable bytes represent themselves; the rest use code points from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def _concat_consecutive_lists(
    lists: pa.ListArray, group_offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate consecutive lists, given the start index of each group and the end index of the last."""
    return _build_list_array(lists.offsets.to_numpy()[group_offsets], lists.values)


def _ids_to_bytes(id_lists: pa.ListArray) -> pa.Array:
    """Return a zero-copy view of id lists as byte strings, which Arrow can hash and Python can cache cheaply."""
    offsets = pa.py_buffer(id_lists.offsets.to_numpy() * 4)
    return pa.Array.from_buffers(
        pa.binary(),
        len(id_lists),
        [None, offsets, pa.py_buffer(id_lists.values.to_numpy())],
    )


def _bytes_to_ids(packed: pa.Array) -> pa.ListArray:
    offsets = counts_to_offsets(pc.binary_length(packed).to_numpy() // 4)
    return _build_list_array(
        offsets, np.frombuffer(packed.buffers()[2] or b"", np.int32, offsets[-1])
    )


class MergeTable:
    """BPE merge rules in rank order, as rows of left id, right id and merged id."""

    def __init__(self, merges: np.ndarray) -> None:
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._merged = merges[:, 2]
        self._never = len(merges)
        self._ranks = np.append(np.argsort(pairs), self._never)
        self._pairs = np.append(np.sort(pairs), 1 << 62)

    def _rank_at(
        self, positions: np.ndarray, tokens: np.ndarray, fragment_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the token at each position with the next token in its fragment."""
        next_positions = np.minimum(positions + 1, len(tokens) - 1)
        pairs = tokens[positions].astype(np.int64) << 32 | tokens[next_positions]
        indices = np.searchsorted(self._pairs, pairs)
        can_merge = (
            (self._pairs[indices] == pairs)
            & (fragment_ids[positions] == fragment_ids[next_positions])
            & (positions < next_positions)
        )
        return np.where(can_merge, self._ranks[indices], self._never)

    def apply(self, fragments: pa.ListArray) -> pa.ListArray:
        """Merge all fragments in vectorized rounds, applying each fragment's lowest-ranked merge per round."""
        tokens = fragments.flatten().to_numpy().copy()
        fragment_ids = pc.list_parent_indices(fragments).to_numpy().astype(np.int32)
        ranks = np.full(len(tokens), -1, np.int32)
        results = [(tokens[:0], fragment_ids[:0])]
        while len(tokens) and len(results) <= _VECTORIZED_ROUNDS:
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank_at(stale, tokens, fragment_ids)
            starts = np.flatnonzero(np.diff(fragment_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens))
            )
            is_active = min_ranks < self._never
            results.append((tokens[~is_active], fragment_ids[~is_active]))
            positions = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical tokens, so merge every other pair, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
            )
            positions = positions[(positions - run_starts) % 2 == 0]
            tokens[positions] = self._merged[ranks[positions]]
            ranks[positions] = ranks[positions - 1] = -1
            is_active[positions + 1] = False
            tokens = tokens[is_active]
            fragment_ids = fragment_ids[is_active]
            ranks = ranks[is_active]
        for start, stop in pairwise(
            np.flatnonzero(np.diff(fragment_ids, prepend=-1, append=-1))
        ):
            merged = self._finish(tokens[start:stop])
            results.append((merged, fragment_ids[start : start + len(merged)]))
        tokens, fragment_ids = map(np.concatenate, zip(*results))
        starts = counts_to_offsets(np.bincount(fragment_ids, minlength=len(fragments)))
        return _build_list_array(
            starts, tokens[np.argsort(fragment_ids, kind="stable")]
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs[:-1].tolist(), self._ranks.tolist()))

    def _finish(self, fragment: np.ndarray) -> np.ndarray:
        """Merge one fragment using a priority queue of its pairs, avoiding a full scan for every rank."""
        # Tokens form a circular doubly linked list with a -1 sentinel. Tokens removed by a merge are also set to -1.
        size = len(fragment)
        get_pair_rank = self._rank_of_pair.get
        tokens = array("i", np.append(fragment, -1).astype(np.intc).tobytes())
        next_pos = array("i", chain(range(1, size + 1), [0]))
        prev_pos = array("i", chain([size], range(size)))

        def get_rank_at(pos: int) -> int | None:
            return get_pair_rank(tokens[pos] << 32 | tokens[next_pos[pos]])

        queue = [
            rank * size + pos
            for pos in range(size)
            if (rank := get_rank_at(pos)) is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = divmod(heappop(queue), size)
            if get_rank_at(pos) == rank:
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = self._merged[rank], -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank_at(changed_pos)) is not None:
                        heappush(queue, rank * size + changed_pos)
        merged = np.array(tokens, np.int32)
        return merged[merged >= 0]


class Vocabulary:
    """A byte-level BPE model, assumed unmodified since training so each token comes from one merge of earlier ones."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = json.dumps(spec["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token[option]
                for token in spec["added_tokens"]
                for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            )
            or "ByteLevel" not in pre_tokenizer
            or '"add_prefix_space": true' in pre_tokenizer
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model.")
        ids = self.ids = model["vocab"]
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.word_end = model.get("end_of_word_suffix") or ""
        self.has_decoder = spec["decoder"] is not None
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        self._text_steps = json.dumps(
            spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )

        # Lookup tables indexed by symbol: the byte symbols first, then one symbol per added token.
        self._symbol_of_added = {
            token: chr(code) for code, token in enumerate(self.added, _SYMBOL_CODES)
        }
        self._inner_ids, self._last_ids = (
            np.array(
                [
                    *(ids.get(chr(code) + suffix, -1) for code in range(_SYMBOL_CODES)),
                    *self.added.values(),
                ],
                np.int32,
            )
            for suffix in ("", self.word_end)
        )
        self._joinable = np.zeros((len(self._inner_ids),) * 2, bool)
        for left, right in {
            pair
            for token in ids
            for pair in pairwise(token.removesuffix(self.word_end))
        }:
            self._joinable[ord(left), ord(right)] = True

    def encode(
        self, texts: pa.Array, chunk_cache: dict[str, bytes] | None = None
    ) -> pa.ListArray:
        """Return each text's token ids. Only distinct uncached chunks are encoded, and Arrow reassembles the results."""
        chunk_cache = {} if chunk_cache is None else chunk_cache
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = np.fromiter(
            map(chunk_cache.get, unique_chunks), object, len(unique_chunks)
        )
        is_miss = np.equal(packed, None)
        packed[is_miss] = _ids_to_bytes(
            self._encode_chunks(unique_chunks[is_miss].tolist())
        ).to_numpy(zero_copy_only=False)
        if len(chunk_cache) < _CACHED_CHUNKS:
            should_cache = is_miss & (
                pc.binary_length(dict_encoded.dictionary).to_numpy() <= _LONGEST_CACHED
            )
            chunk_cache.update(zip(unique_chunks[should_cache], packed[should_cache]))
        return _concat_consecutive_lists(
            _bytes_to_ids(pa.array(packed, pa.binary()).take(dict_encoded.indices)),
            chunk_offsets,
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words_per_chunk = self._split_words(chunks)
        words = list(chain.from_iterable(words_per_chunk))
        fragments, fragment_offsets = self.fragments(words)
        dict_encoded = _ids_to_bytes(fragments).dictionary_encode()
        merged = self._merges.apply(_bytes_to_ids(dict_encoded.dictionary)).take(
            dict_encoded.indices
        )
        return _concat_consecutive_lists(
            merged, fragment_offsets[counts_to_offsets(list(map(len, words_per_chunk)))]
        )

    def fragments(self, words: list[str]) -> tuple[pa.ListArray, np.ndarray]:
        """Split words, given as byte symbols, at every boundary that no token can span.

        Returns the fragments as single-byte token ids, and the index of each word's first fragment.
        """
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_offsets = counts_to_offsets(list(map(len, words)))
        ids = self._inner_ids[symbols]
        ids[word_offsets[1:] - 1] = self._last_ids[symbols[word_offsets[1:] - 1]]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _build_list_array(boundaries, ids), np.searchsorted(
            boundaries, word_offsets
        )

    def _split_words(self, chunks: list[str]) -> list[list[str]]:
        """Normalize and pre-tokenize each chunk into words of byte symbols. An added token becomes a one-symbol word."""
        tokenizer = Tokenizer.from_str(self._text_steps)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})"
        )

        def split(text: str) -> list[str]:
            return [word for word, _ in pre_tokenize(normalize(text))]

        split_cached = cache(split)
        byte_to_symbol = {
            byte: symbol for symbol, byte in _build_symbol_to_byte_map().items()
        }

        def split_plain(prefix: str, letters: str, punctuation: str) -> list[str]:
            *whitespace, word_start = split_cached(prefix)
            return [
                *whitespace,
                word_start
                + letters.encode().decode("latin-1").translate(byte_to_symbol),
                *split_cached(punctuation),
            ]

        # The library is slow on many short texts. If this tokenizer leaves lowercase letters unchanged and
        # splits at punctuation, only a plain chunk's prefix and trailing punctuation need to go through it.
        use_fast_path = all(
            split_plain(*parts) == split("".join(parts)) for parts in _PLAIN_SAMPLES
        )

        def split_chunk(chunk: str) -> list[str]:
            if not added_pattern.search(chunk):
                plain_match = use_fast_path and _PLAIN_CHUNK.fullmatch(chunk)
                return (
                    split_plain(*plain_match.groups()) if plain_match else split(chunk)
                )
            if chunk in self.added:
                return [self._symbol_of_added[chunk]]
            return [
                word
                for part in added_pattern.split(chunk)
                for word in split_chunk(part)
            ]

        return list(map(split_chunk, chunks))

    @cached_property
    def _spellings(self) -> dict[bool, pa.Array]:
        """Lookup tables from token id to vocabulary string (key False) and to decoded bytes (key True)."""
        symbol_to_byte = _build_symbol_to_byte_map()
        word_suffix = self.word_end.encode()
        id_to_token = {
            token_id: token for token, token_id in (self.ids | self.added).items()
        }

        def decode_token(token: str) -> bytes:
            raw = (
                token.encode()
                if token in self.added
                else bytes(map(symbol_to_byte.get, token))
            )
            return (
                raw.removesuffix(word_suffix) + b" "
                if word_suffix and raw.endswith(word_suffix)
                else raw
            )

        tokens = [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        return {
            False: pa.array(tokens, pa.binary()),
            True: pa.array([token and decode_token(token) for token in tokens]),
        }

    def decode(self, sequences: pa.ListArray, readable: bool | None = None) -> pa.Array:
        readable = self.has_decoder if readable is None else readable
        id_to_token = self._spellings[readable]
        ids = sequences.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(id_to_token))
        is_known &= np.asarray(id_to_token.is_valid())[ids * is_known]
        end_offsets = np.cumsum(pc.list_value_length(sequences).fill_null(0).to_numpy())
        end_offsets -= np.searchsorted(np.flatnonzero(~is_known), end_offsets)
        tokens = _build_list_array(
            np.append(0, end_offsets), id_to_token.take(ids[is_known])
        )
        if not readable:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = (
            raw.decode(errors="replace")
            for raw in pc.binary_join(tokens, b"").to_pylist()
        )
        return pa.array(
            [text.removesuffix(" ") if self.word_end else text for text in texts],
            pa.string(),
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever whitespace follows a word, a boundary that no pre-token spans.

    Returns the chunks and the index of each text's first chunk.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    raw = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_whitespace = (raw == 0x20) | ((raw >= 0x09) & (raw <= 0x0D))
    word_ends = np.flatnonzero(is_whitespace[1:] & (raw[:-1] > 0x20)) + 1
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[
        word_ends[
            (raw[word_ends - 1] < 0x80)
            | ~np.isin(raw[word_ends - 2], _MULTIBYTE_SPACE_BYTES)
        ]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), np.searchsorted(boundaries, text_offsets)


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Replace the text column with `token_ids` and their count `n_tokens`, without a shuffle.

    The ids match the `tokenizers` library with no special tokens added and no truncation or
    padding. Texts are encoded in full; null or empty text produces no ids. Rows are encoded
    independently, so duplicate rows get identical ids. With `round_trip`, the same pass also adds
    the `decoded` column that `decode_ids` would produce.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)
    # Each task gets its own copy of the cache, which is discarded when the task ends.
    chunk_cache: dict[str, bytes] = {}

    def encode(texts: pa.Array) -> ConvertedBatches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), SUB_BATCH_BYTES
        ):
            ids = broadcast_vocab.value.encode(texts[row_slice], chunk_cache)
            yield row_slice, (
                [ids, broadcast_vocab.value.decode(ids)] if round_trip else [ids]
            )

    input_df = df.withColumn("token_ids", F.col(text_col).cast("string")).drop(text_col)
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if round_trip else {}
    )
    return _map_column_in_batches(
        input_df, "token_ids", output_types, encode
    ).withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, readable: bool | None = None
) -> DataFrame:
    """Decode `token_ids` into a `decoded` column. Unknown and null ids are skipped; a null list gives an empty string.

    With `readable`, tokens are decoded to their bytes and end-of-word suffixes become spaces. Otherwise
    the raw vocabulary strings are joined with spaces. As in the `tokenizers` library, the output is
    readable by default if the tokenizer file defines a decoder.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, vocabulary)

    def decode(sequences: pa.Array) -> ConvertedBatches:
        for row_slice in iter_bounded_slices(
            pc.list_value_length(sequences).fill_null(0).to_numpy(), _SUB_BATCH_TOKENS
        ):
            yield row_slice, [
                broadcast_vocab.value.decode(sequences[row_slice], readable)
            ]

    return _map_column_in_batches(df, "token_ids", {"decoded": "string"}, decode)


def _map_column_in_batches(
    df: DataFrame,
    input_col: str,
    output_types: dict[str, str],
    convert: Callable[..., ConvertedBatches],
) -> DataFrame:
    """Derive output columns from `input_col`. The output is larger than the input, so it is yielded in sub-batches."""
    limit_arrow_batch_size(df.sparkSession)
    struct_df = df.select(F.struct("*").alias("row"))
    passthrough_cols = [name for name in df.columns if name.lower() not in output_types]
    schema = (
        df.drop(*output_types)
        .withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
        .schema
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_batch = pa.RecordBatch.from_struct_array(batch["row"])
            for row_slice, columns in convert(input_batch[input_col]):
                yield pa.record_batch(
                    [
                        *input_batch.select(passthrough_cols)[row_slice].columns,
                        *columns,
                    ],
                    names=schema.names,
                )
            release_memory()

    return struct_df.mapInArrow(convert_batches, schema)
