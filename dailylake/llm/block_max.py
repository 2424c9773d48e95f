"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Examples are partitioned into blocks, and each term's posting list stores its maximum weight per
block. These maxima give an upper bound on a query's cosine similarity to any example in a block.
Blocks are scored in descending order of that bound until none can reach the current k-th best score
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011).
"""

import numpy as np

from dailylake.llm.blocks import expand_ranges


class BlockMaxIndex:
    """Inverted index of `(example, term, weight)` postings with positive weights, grouped by term and block.

    A run is the segment of a term's posting list that falls within one block.
    """

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        vocab_size: int,
        block_size: int = 64,
    ):
        sort_order = np.lexsort((examples, terms))
        self.examples = examples[sort_order]
        self.weights = weights[sort_order]
        self.block_size = block_size
        self.block_count = int(examples.max(initial=0)) // block_size + 1
        posting_keys = (
            terms[sort_order].astype(np.int64) * self.block_count
            + self.examples // block_size
        )
        run_keys, self.run_starts, self.run_sizes = np.unique(
            posting_keys, return_index=True, return_counts=True
        )
        self.run_blocks = run_keys % self.block_count
        self.run_maxima = np.maximum.reduceat(self.weights, self.run_starts)
        self.term_runs = (run_keys // self.block_count).searchsorted(
            np.arange(vocab_size + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` examples with positive cosine similarity and their scores; ties go to the lowest index."""
        run_counts = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = expand_ranges(self.term_runs[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        run_blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(
            run_blocks, self.run_maxima[runs] * query_weights, self.block_count
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        neighbours = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 8
        while len(pending_blocks):
            batch_blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_positions = np.full(self.block_count, -1)
            batch_positions[batch_blocks] = np.arange(len(batch_blocks))
            in_batch = batch_positions[run_blocks] >= 0
            run_sizes = self.run_sizes[runs[in_batch]]
            postings = expand_ranges(self.run_starts[runs[in_batch]], run_sizes)
            block_ids, offsets_in_block = np.divmod(
                self.examples[postings], self.block_size
            )
            products = self.weights[postings] * query_weights[in_batch].repeat(
                run_sizes
            )
            batch_scores = np.bincount(
                batch_positions[block_ids] * self.block_size + offsets_in_block,
                products,
            )
            hit_indices = np.flatnonzero(batch_scores)
            neighbours = np.append(
                neighbours,
                batch_blocks[hit_indices // self.block_size] * self.block_size
                + hit_indices % self.block_size,
            )
            scores = np.append(scores, batch_scores[hit_indices])
            top_k = np.lexsort((neighbours, -scores))[:k]
            neighbours = neighbours[top_k]
            scores = scores[top_k]
            if len(neighbours) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size *= 4
        return neighbours, scores
