"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs."""

import numpy as np

# A leaf packs its pair's rank in the high bits and its position in the low bits, so the minimum
# leaf is the leftmost highest-priority merge.
_POSITION_BITS = 32
_NO_MERGE = np.iinfo(np.int64).max
# Below this many words (e.g. one very long word), NumPy call overhead outweighs vectorization.
_MIN_VECTORIZED_ROWS = 10


class MergeTable:
    """BPE merge rules, built from (left id, right id, merged id) rows in priority order."""

    def __init__(self, merges: np.ndarray, vocabulary_size: int):
        self.gap = vocabulary_size
        self.merged = merges[:, 2]
        # If a pair is listed more than once, the last entry takes precedence.
        pairs, rev_idx = np.unique(
            self._pair(merges[::-1, 0], merges[::-1, 1]), return_index=True
        )
        self._pairs = np.append(pairs, _NO_MERGE)
        self._ranks = np.append(len(merges) - 1 - rev_idx, 0) << _POSITION_BITS
        self._rank_of = dict(
            zip(self._pairs.tolist(), self._ranks.tolist(), strict=True)
        )

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self.gap + 1) + right

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return leaf values for id pairs. The `gap` id marks an empty cell and never merges."""
        pairs = self._pair(left, right)
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices] | positions, _NO_MERGE
        )

    def leaf(self, left: int, right: int, position: int) -> int:
        """Return the leaf value for a single pair; the scalar version of `leaves`."""
        return self._rank_of.get(self._pair(left, right), _NO_MERGE) | position


def merge_words(
    table: MergeTable, symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to concatenated words; return their tokens and per-word token counts.

    Words padded to the same power-of-two length are batched, with one merge per word per step.
    """
    symbols = symbols.astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    depths = np.frexp(lengths)[1]
    for depth in np.unique(depths[lengths > 1]).tolist():
        word_indices = np.flatnonzero(depths == depth)
        columns = np.arange(1 << depth)
        mask = columns < lengths[word_indices, None]
        positions = (starts[word_indices, None] + columns)[mask]
        padded = np.full(mask.shape, table.gap)
        padded[mask] = symbols[positions]
        _SegmentTrees(table, padded.reshape(-1), depth).merge()
        symbols[positions] = padded[mask]
    is_token = symbols != table.gap
    token_offsets = np.concatenate([[0], np.cumsum(is_token)])
    return symbols[is_token], token_offsets[starts + lengths] - token_offsets[starts]


class _SegmentTrees:
    """One segment tree per row of 2**depth cells. Every row ends in at least one `gap` cell.

    All trees share one array in heap order: cell i has leaf `size + i` and node n has parent
    `n // 2`, so row r has its root at `rows + r`. Active cells form a doubly linked list.
    """

    def __init__(self, table: MergeTable, cells: np.ndarray, depth: int):
        self._table = table
        self._depth = depth
        self._size = len(cells)
        self._rows = len(cells) >> depth
        positions = np.arange(len(cells))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        tree = np.empty(2 * len(cells), np.int64)
        tree[len(cells) :] = table.leaves(cells, cells[next_pos], positions)
        for level in range(depth):
            level_start = len(cells) >> level
            children = tree[level_start : 2 * level_start]
            tree[level_start // 2 : level_start] = np.minimum(
                children[::2], children[1::2]
            )
        self._arrays = tree, cells, next_pos, prev_pos

    def merge(self) -> None:
        """Merge the cells in place until no mergeable pairs remain."""
        if self._rows >= _MIN_VECTORIZED_ROWS:
            self._merge_side_by_side()
        else:
            for root in range(self._rows, 2 * self._rows):
                self._merge_alone(root)

    def _merge_side_by_side(self) -> None:
        table, (tree, cells, next_pos, prev_pos) = self._table, self._arrays
        roots = np.arange(self._rows, 2 * self._rows)
        while len(roots := roots[tree[roots] != _NO_MERGE]):
            rank, left = np.divmod(tree[roots], 1 << _POSITION_BITS)
            right = next_pos[left]
            successor = next_pos[right]
            cells[left], cells[right] = table.merged[rank], table.gap
            next_pos[left], prev_pos[successor] = successor, left

            changed = np.concatenate([prev_pos[left], left, right])
            nodes = changed + self._size
            tree[nodes] = min_leaf = table.leaves(
                cells[changed], cells[next_pos[changed]], changed
            )
            for _ in range(self._depth):
                min_leaf = np.minimum(min_leaf, tree[nodes ^ 1])
                nodes >>= 1
                tree[nodes] = min_leaf

    def _merge_alone(self, root: int) -> None:
        table, (tree, cells, next_pos, prev_pos) = self._table, map(
            memoryview, self._arrays
        )
        while tree[root] != _NO_MERGE:
            rank, left = divmod(tree[root], 1 << _POSITION_BITS)
            right = next_pos[left]
            successor = next_pos[right]
            cells[left], cells[right] = table.merged[rank], table.gap
            next_pos[left], prev_pos[successor] = successor, left

            for cell in (right, prev_pos[left], left):
                node = cell + self._size
                tree[node] = min_leaf = table.leaf(
                    cells[cell], cells[next_pos[cell]], cell
                )
                for _ in range(self._depth):
                    min_leaf = min(min_leaf, tree[node ^ 1])
                    node >>= 1
                    if tree[node] == min_leaf:
                        break
                    tree[node] = min_leaf
