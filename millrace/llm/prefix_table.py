"""Byte-pair encoding (BPE) by dynamic programming over prefixes instead of a priority queue of merges.

A token sequence is a valid encoding if and only if every adjacent pair is a valid encoding (Berglund and van der Merwe
2023). Every prefix of a text therefore has exactly one possible last token: among the automaton's matches ending there,
the one that is compatible with the last token of the preceding prefix. A forward pass fills a table of these tokens,
and backtracking recovers the ids. Runtime is linear in the text length, regardless of word length.

Text is first split into segments at boundaries that no token can span. Segments are deduplicated and then processed
together, one character per vectorised step.
"""

from __future__ import annotations

import math
import sys
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from millrace.llm.piece_model import NORMAL, PieceModel
from millrace.session import register_module_by_value

register_module_by_value(__name__)

# Valid text never contains a lone surrogate, so these are safe as begin and end sentinels.
_BEGIN, _END = "\ud800", "\ud801"
_NONE = -1
_FEW_SEGMENTS_THRESHOLD = 16


class PrefixEncoder:
    """Compiles a model into lookup tables and uses them to encode batches of texts."""

    def __init__(self, model: PieceModel) -> None:
        ids = {
            piece: i for i, piece in enumerate(model.pieces) if model.kinds[i] == NORMAL
        }
        self._pairs = _TokenPairValidator(ids, model.scores)
        self._automaton = _Automaton(
            {piece: i for piece, i in ids.items() if self._pairs.can_occur[i]}
        )
        self._singles = {piece: i for piece, i in ids.items() if len(piece) == 1}
        self._singles |= {_BEGIN: model.begin_id, _END: model.end_id}
        self._byte_ids = [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each text, wrapped in the begin and end ids."""
        joined = "".join(_BEGIN + text + _END for text in texts)
        codepoints = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        splits = np.flatnonzero(
            np.concatenate([[True], ~self._automaton.may_join(codepoints), [True]])
        )
        buffers = [
            None,
            pa.py_buffer(splits * codepoints.itemsize),
            pa.py_buffer(codepoints),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        _, offsets, data = segments.dictionary.buffers()
        bounds = (
            np.frombuffer(offsets, np.int64, len(segments.dictionary) + 1)
            // codepoints.itemsize
        )
        distinct = np.frombuffer(data, codepoints.dtype, bounds[-1])

        encoded = self._read_backwards(
            distinct, bounds, self._last_tokens(distinct, bounds)
        )
        ids = encoded.take(segments.indices).flatten()
        text_starts = np.flatnonzero(ids.to_numpy() == self._singles[_BEGIN])
        return pa.ListArray.from_arrays(np.append(text_starts, len(ids)), ids)

    def _last_tokens(self, codepoints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return, for each position, the last token of the segment prefix ending there."""
        automaton = self._automaton
        last_tokens = np.full(len(codepoints), _NONE, np.int32)
        positions = bounds[:-1]
        ends = bounds[1:]
        states = np.zeros(len(bounds) - 1, np.int64)
        n_read = 0
        while len(positions) > _FEW_SEGMENTS_THRESHOLD:
            states = automaton.step(states, codepoints[positions])
            n_read = n_read + 1
            pending = positions
            tokens = automaton.longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                has_previous = (tokens != _NONE) & (automaton.lengths[tokens] < n_read)
                pending = pending[has_previous]
                tokens = tokens[has_previous]
                incompatible = ~self._pairs.compatible(
                    last_tokens[pending - automaton.lengths[tokens]], tokens
                )
                pending = pending[incompatible]
                tokens = automaton.shorter[tokens[incompatible]]
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]

        # Finish the few longest segments in a scalar loop: an array operation per character would cost 100x as much.
        is_compatible = cache(
            lambda left, right: self._pairs.compatible(
                np.array([left]), np.array([right])
            )[0]
        )
        for start, end, state in zip(
            positions.tolist(), ends.tolist(), states.tolist()
        ):
            for pos in range(start, end):
                state = automaton.step(state, codepoints[pos])
                token = automaton.longest.item(state)
                prefix_len = n_read + pos + 1 - start
                while (
                    token != _NONE
                    and (token_len := automaton.lengths.item(token)) < prefix_len
                ):
                    if is_compatible(last_tokens.item(pos - token_len), token):
                        break
                    token = automaton.shorter.item(token)
                last_tokens[pos] = token
        return last_tokens

    def _read_backwards(
        self, codepoints: np.ndarray, bounds: np.ndarray, last_tokens: np.ndarray
    ) -> pa.ListArray:
        """Backtrack to recover each segment's ids. An unmatched character uses its own token or byte fallback."""
        counts = np.zeros(len(codepoints), np.int32)
        positions = bounds[1:] - 1
        starts = bounds[:-1]
        while len(positions):
            counts[positions] = 1
            positions = positions - np.where(
                last_tokens[positions] == _NONE,
                1,
                self._automaton.lengths[last_tokens[positions]],
            )
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )

        fallbacks = {
            pos: self._spell(chr(codepoints[pos]))
            for pos in np.flatnonzero(last_tokens == _NONE)
        }
        counts[list(fallbacks)] = [len(char_ids) for char_ids in fallbacks.values()]
        ids = np.repeat(last_tokens, counts)
        offsets = np.append(0, np.cumsum(counts))
        for pos, char_ids in fallbacks.items():
            ids[offsets[pos] : offsets[pos + 1]] = char_ids
        return pa.ListArray.from_arrays(offsets[bounds], ids)

    def _spell(self, char: str) -> list[int]:
        if char in self._singles:
            return [self._singles[char]]
        return [self._byte_ids[byte] for byte in char.encode()]


class _Automaton:
    """Aho-Corasick automaton. `longest` maps a state to its longest match, `shorter` a token to the next shorter one."""

    def __init__(self, ids: dict[str, int]) -> None:
        alphabet = sorted({char for piece in ids if len(piece) > 1 for char in piece})
        self._points = [ord(char) for char in alphabet]
        char_index = {char: i for i, char in enumerate(alphabet, 1)}
        prefixes = {
            piece[:end]
            for piece in ids
            if piece[0] in char_index
            for end in range(len(piece) + 1)
        } | {""}
        states = {
            prefix: i
            for i, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }

        def find_longest_suffix(text: str, lookup: dict[str, int]) -> int:
            return next(
                (lookup[text[i:]] for i in range(len(text) + 1) if text[i:] in lookup),
                _NONE,
            )

        self.longest = np.array(
            [find_longest_suffix(prefix, ids) for prefix in states], np.int32
        )
        self.shorter, self.lengths = np.zeros((2, max(ids.values()) + 1), np.int32)
        self.shorter[list(ids.values())] = [
            find_longest_suffix(piece[1:], ids) for piece in ids
        ]
        self.lengths[list(ids.values())] = [len(piece) for piece in ids]
        edges = [
            (
                len(s),
                states[s[:-1]],
                char_index[s[-1]],
                find_longest_suffix(s[1:], states),
            )
            for s in states
            if s
        ]
        self._edges = np.array(edges, np.int32).reshape(-1, 4)
        self._joins = np.zeros((len(alphabet) + 1,) * 2, bool)
        for prefix in states.keys() - {"", *alphabet}:
            self._joins[char_index[prefix[-2]], char_index[prefix[-1]]] = True

    def may_join(self, codepoints: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs in any token."""
        char_indices = self._letters[codepoints]
        return self._joins[char_indices[:-1], char_indices[1:]]

    def step(self, states: np.ndarray, codepoints: np.ndarray) -> np.ndarray:
        """Advance each state by one character."""
        return self._moves[states, self._letters[codepoints]]

    @cached_property
    def _letters(self) -> np.ndarray:
        char_index = np.zeros(sys.maxunicode + 1, np.min_scalar_type(len(self._joins)))
        char_index[self._points] = np.arange(1, len(self._joins))
        return char_index

    @cached_property
    def _moves(self) -> np.ndarray:
        """The full transition table. It is far larger than the trie, so each task builds it lazily."""
        transitions = np.zeros(
            (len(self.longest), len(self._joins)), np.min_scalar_type(len(self.longest))
        )
        depths, parents, char_indices, failure_links = self._edges.T
        for depth in np.unique(depths):
            level = np.flatnonzero(depths == depth)
            transitions[parents[level], char_indices[level]] = level + 1
            transitions[level + 1] = transitions[failure_links[level]]
        return transitions


class _TokenPairValidator:
    """Checks whether two tokens can be adjacent by replaying each token's merge sequence."""

    def __init__(self, ids: dict[str, int], scores: tuple[float, ...]) -> None:
        self._size = len(scores)
        self._next_score = np.full(
            (len(scores), max(map(len, ids))), -np.inf, np.float32
        )
        self._head, self._tail = np.zeros(
            (2, *self._next_score.shape), np.min_scalar_type(len(scores))
        )
        self.can_occur = np.zeros(len(scores), bool)
        merges = {self._size**2: -math.inf}
        for piece, token in ids.items():
            splits = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
            merges |= {
                ids[a] * self._size + ids[b]: scores[token]
                for a, b in splits
                if a in ids and b in ids
            }
            parts = list(piece)
            for step in range(len(piece)):
                self._head[token, step], self._tail[token, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
                candidates = [
                    (-scores[ids[a + b]], i)
                    for i, (a, b) in enumerate(zip(parts, parts[1:]))
                    if a + b in ids
                ]
                if candidates:
                    cost, i = min(candidates)
                    self._next_score[token, step], parts[i : i + 2] = -cost, [
                        parts[i] + parts[i + 1]
                    ]
            self.can_occur[token] = len(parts) == 1
        self._merge_keys = np.array(sorted(merges))
        self._merge_scores = np.array(
            [merges[key] for key in sorted(merges)], np.float32
        )

    def compatible(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        """Return whether both tokens fully merge before any merge across their boundary. The leftmost wins ties."""
        pairs = pa.array(
            left_tokens.astype(np.int64) * self._size + right_tokens
        ).dictionary_encode()
        is_valid = np.ones(len(pairs.dictionary), bool)
        left_idx, right_idx = np.multiply(
            np.divmod(pairs.dictionary.to_numpy(), self._size),
            self._next_score.shape[1],
        )
        pending = np.arange(len(is_valid))
        while len(pending):
            left_score = self._next_score.take(left_idx)
            right_score = self._next_score.take(right_idx)
            cross_key = self._tail.take(left_idx).astype(
                np.int64
            ) * self._size + self._head.take(right_idx)
            merge_idx = np.searchsorted(self._merge_keys, cross_key)
            cross_score = np.where(
                self._merge_keys[merge_idx] == cross_key,
                self._merge_scores[merge_idx],
                -np.inf,
            )
            is_valid[pending] = (cross_score <= left_score) | (
                cross_score < right_score
            )
            active = is_valid[pending] & (np.maximum(left_score, right_score) > -np.inf)
            left_first = left_score >= right_score
            pending = pending[active]
            left_idx = (left_idx + left_first)[active]
            right_idx = (right_idx + ~left_first)[active]
        return is_valid[pairs.indices.to_numpy()]
