"""Byte-pair encoding (BPE) merges using speculation and verification.

A token sequence is a word's encoding if and only if every token and every adjacent pair of tokens encodes to
itself (Berglund and van der Merwe, 2023). Greedy longest matches are therefore proposed for all words at once,
all adjacent pairs are verified at once, and only words with an invalid pair fall back to step-by-step merging.

Words are stored in one flat array of symbols, each word terminated by ``END``.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

END = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorized merging takes one pass over a word per merge, so longer words use a heap.
_LONG_WORD_LENGTH = 64


class MergeTable:
    """BPE merge table built from rank-ordered (left, right, result) ``merges`` for a vocabulary of ``size`` ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        left, right, self._result = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        # Reserve one extra entry so that END acts as a symbol that never merges.
        self._radix = size + 1
        self._born, self._left, self._right = np.full((3, self._radix), -1)
        (
            self._born[self._result],
            self._left[self._result],
            self._right[self._result],
        ) = (ranks, left, right)
        max_child_ranks = np.maximum(self._born[left], self._born[right])
        if (self._born[self._result] != ranks).any() or (
            max_child_ranks >= ranks
        ).any():
            raise ValueError(
                "each token must come from one merge, which ranks after those of its two parts"
            )
        self._pairs = pd.Index(left * self._radix + right)
        self._rank_of_pair = dict(zip(self._pairs.tolist(), ranks.tolist()))
        self._edges, self._token_at = self._build_trie(
            merges, self._stay_apart(left, right, ranks)
        )

    def encode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the token that starts at each position, or ``END`` where none does."""
        tokens = self.propose(symbols)
        word_ids = np.cumsum(symbols == END) - (symbols == END)
        is_invalid = np.zeros(len(symbols), bool)
        is_invalid[word_ids[self.refute(tokens, word_ids)]] = True
        is_long = np.bincount(word_ids, minlength=len(symbols)) > _LONG_WORD_LENGTH
        for merge_fn, word_mask in (
            (self._merge_in_arrays, is_invalid & ~is_long),
            (self._merge_by_heap, is_invalid & is_long),
        ):
            symbol_mask = word_mask[word_ids]
            tokens[symbol_mask] = merge_fn(symbols[symbol_mask])
        return tokens

    def propose(self, symbols: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy longest match, using the same output layout as ``encode``."""
        longest_tokens = symbols.copy()
        match_lengths = np.ones(len(symbols), np.int64)
        starts = np.flatnonzero(symbols != END)
        nodes, depth = symbols[starts], 1
        while len(starts):
            edges = self._edges.get_indexer(
                nodes * self._radix + symbols[starts + depth]
            )
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            nodes, depth = edges + self._radix, depth + 1
            node_tokens = self._token_at[edges]
            is_terminal = node_tokens != END
            longest_tokens[starts[is_terminal]], match_lengths[starts[is_terminal]] = (
                node_tokens[is_terminal],
                depth,
            )

        token_starts = []
        position = 0
        lengths = match_lengths.tolist()
        while position < len(lengths):
            token_starts.append(position)
            position += lengths[position]
        token_starts = np.array(token_starts, np.intp)
        tokens = np.full(len(symbols), END)
        tokens[token_starts] = longest_tokens[token_starts]
        return tokens

    def refute(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the positions of proposed tokens that form an invalid BPE pair with the next token in their word."""
        starts = np.flatnonzero(tokens != END)
        same_word = word_ids[starts[:-1]] == word_ids[starts[1:]]
        left_starts = starts[:-1][same_word]
        right_starts = starts[1:][same_word]
        return left_starts[
            ~self._stay_apart(
                tokens[left_starts],
                tokens[right_starts],
                np.full(len(left_starts), _NO_MERGE_RANK),
            )
        ]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below ``rank_limits`` crosses the token boundary.

        Merges are undone from latest to earliest. At each step, the two subtokens at the boundary must not merge
        before the merge that consumed one of them. Rank ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        while len(active_pairs):
            crosses_boundary = self._ranks(left, right) < rank_limits
            is_valid[active_pairs[crosses_boundary]] = False
            left_ranks = self._born[left]
            right_ranks = self._born[right]
            undo_left = left_ranks > right_ranks
            is_active = ~crosses_boundary & (np.maximum(left_ranks, right_ranks) >= 0)
            rank_limits = np.where(undo_left, left_ranks, right_ranks + 1)[is_active]
            left = np.where(undo_left, self._right[left], left)[is_active]
            right = np.where(undo_left, right, self._left[right])[is_active]
            active_pairs = active_pairs[is_active]
        return is_valid

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._radix + right)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]], reachable_mask: np.ndarray
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of tokens that encode to themselves. A symbol is its own node; edge i leads to node radix + i."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        edges: dict[int, int] = {}
        token_by_node = {}
        for (left, right, token), is_reachable in zip(merges, reachable_mask):
            if is_reachable and left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[token] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = edges.setdefault(
                        node * self._radix + symbol, self._radix + len(edges)
                    )
                token_by_node[node] = token
        return pd.Index(list(edges), np.int64), np.array(
            [token_by_node.get(node, END) for node in edges.values()], np.int64
        )

    def _merge_in_arrays(self, symbols: np.ndarray) -> np.ndarray:
        """Apply each word's leftmost lowest-rank merge per pass, excluding finished words from later passes."""
        tokens = np.full(len(symbols), END)
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(symbols):
            word_ends = np.flatnonzero(symbols == END)
            word_lengths = np.diff(word_ends, prepend=-1)
            best_merges = np.minimum.reduceat(
                ranks * len(ranks) + np.arange(len(ranks)), word_ends + 1 - word_lengths
            )
            merge_ranks, merge_indices = np.divmod(best_merges, len(ranks))
            keep_mask = np.repeat(merge_ranks != _NO_MERGE_RANK, word_lengths)
            tokens[positions[~keep_mask]] = symbols[~keep_mask]

            merge_ranks, merge_indices = (
                merge_ranks[merge_ranks != _NO_MERGE_RANK],
                merge_indices[merge_ranks != _NO_MERGE_RANK],
            )
            symbols[merge_indices] = self._result[merge_ranks]
            ranks[merge_indices - 1] = self._ranks(
                symbols[merge_indices - 1], symbols[merge_indices]
            )
            ranks[merge_indices] = self._ranks(
                symbols[merge_indices], symbols[merge_indices + 2]
            )
            keep_mask[merge_indices + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            positions = positions[keep_mask]
        return tokens

    def _merge_by_heap(self, symbols: np.ndarray) -> list[int]:
        tokens = symbols.tolist()
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(position: int) -> int | None:
            if tokens[position] == END:
                return None
            return self._rank_of_pair.get(
                tokens[position] * self._radix + tokens[next_pos[position]]
            )

        ranks = self._ranks(symbols, np.roll(symbols, -1))
        heap = np.sort(
            (ranks * len(tokens) + np.arange(len(tokens)))[ranks != _NO_MERGE_RANK]
        ).tolist()
        while heap:
            rank, position = divmod(heapq.heappop(heap), len(tokens))
            if get_pair_rank(position) != rank:
                continue
            right_pos = next_pos[position]
            tokens[position], tokens[right_pos] = int(self._result[rank]), END
            next_pos[position], prev_pos[next_pos[right_pos]] = (
                next_pos[right_pos],
                position,
            )
            for affected_pos in (prev_pos[position], position):
                if (rank := get_pair_rank(affected_pos)) is not None:
                    heapq.heappush(heap, rank * len(tokens) + affected_pos)
        return tokens
