"""Block-max inverted index (Ding and Suel, 2011) for exact nearest-neighbour search by TF-IDF cosine similarity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cardrisk.llm.texts import concat_ranges

# Round cosine similarities so that ties do not depend on floating-point summation order.
_DECIMALS = 12
_INITIAL_BATCH_SIZE = 4


def tfidf_unit_vector(
    terms: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique term ids in `terms` and their L2-normalized weights, (1 + log count) * idf."""
    unique_terms, counts = np.unique(terms, return_counts=True)
    weights = (1 + np.log(counts)) * idf[unique_terms]
    return unique_terms, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index over examples grouped into blocks, with each term's postings sorted by slot.

    Attributes:
        block_rows: Number of examples per block.
        examples: Maps each slot to the example's position in the input list.
        slots: The slot of each posting's example.
        weights: The weight of each posting.
        starts: Offset of the first posting, per term and block.
        counts: Number of postings, per term and block.
        maxima: Maximum posting weight, per term and block.
    """

    block_rows: int
    examples: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: Sequence[tuple[np.ndarray, np.ndarray]],
        term_count: int,
        block_rows: int = 256,
    ) -> "BlockMaxIndex":
        """Index non-empty unit vectors, clustering them by highest-weighted term to keep the block maxima tight."""
        examples = np.argsort(
            [terms[weights.argmax()] for terms, weights in vectors], kind="stable"
        )
        sorted_vectors = [vectors[example] for example in examples]
        terms = np.concatenate(
            [np.zeros(0, np.int64), *(terms for terms, _ in sorted_vectors)]
        )
        weights = np.concatenate(
            [np.zeros(0), *(weights for _, weights in sorted_vectors)]
        )
        slots = np.repeat(
            np.arange(len(sorted_vectors), dtype=np.int32),
            [len(terms) for terms, _ in sorted_vectors],
        )

        shape = term_count, -(-len(sorted_vectors) // block_rows)
        flat_indices = terms * shape[1] + slots // block_rows
        counts = np.bincount(flat_indices, minlength=shape[0] * shape[1])
        maxima = np.zeros(shape[0] * shape[1])
        np.maximum.at(maxima, flat_indices, weights)
        order = np.argsort(flat_indices, kind="stable")
        tables = (
            (np.cumsum(counts) - counts).astype(np.int32),
            counts.astype(np.int32),
            maxima,
        )
        return cls(
            block_rows,
            examples,
            slots[order],
            weights[order],
            *(table.reshape(shape) for table in tables)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` examples with positive cosine similarity, and their scores. Earlier examples win ties.

        The block maxima give an upper bound on the similarity within each block. Blocks are scored in descending order
        of that bound, in batches of increasing size, until no remaining block can match the k-th best score.
        """
        upper_bounds = weights @ self.maxima[terms]
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        examples = np.zeros(0, np.int64)
        cosines = np.zeros(0)
        batch_size = _INITIAL_BATCH_SIZE
        while len(pending):
            batch_examples, batch_cosines = self._score(
                terms, weights, pending[:batch_size]
            )
            examples = np.concatenate([examples, batch_examples])
            cosines = np.concatenate([cosines, batch_cosines])
            top_k = np.lexsort([examples, -cosines])[:k]
            examples = examples[top_k]
            cosines = cosines[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(examples) == k:
                pending = pending[
                    upper_bounds[pending] >= cosines[-1] - 10.0**-_DECIMALS
                ]
        return examples, cosines

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        counts = self.counts[terms[:, None], blocks]
        postings = concat_ranges(
            self.starts[terms[:, None], blocks].ravel(), counts.ravel()
        )
        slots, inverse_indices = np.unique(self.slots[postings], return_inverse=True)
        cosines = np.bincount(
            inverse_indices,
            self.weights[postings] * np.repeat(weights, counts.sum(axis=1)),
        )
        return self.examples[slots], cosines.round(_DECIMALS)
