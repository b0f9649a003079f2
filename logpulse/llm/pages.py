"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks. Each block is seen by the elements it lies in, the
words of their classes and ids, and the shape of its text; neighbours mostly have the
same label. The field is fitted to labelled pages, and the best labelling of a whole
page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logpulse.llm.blocks import Block, leaf_blocks
from logpulse.llm.frames import type_of
from logpulse.llm.layouts import labelled_page

#: Labelled pages to learn from.
LEARNED_PAGES = 700


def _place_features(within: tuple) -> list[str]:
    """Features of the elements around a block."""
    tags = {tag for tag, _ in within}
    hints = {hint for _, hints in within for hint in hints}
    nearest = next((own for _, own in reversed(within) if own), ())
    return ["any", *(f"near:{h}" for h in sorted(set(nearest))), f"in:{within[-1][0] if within else ''}", *(f"tag:{t}" for t in sorted(tags)), *(f"hint:{h}" for h in sorted(hints))]


def _text_features(block: Block) -> list[str]:
    """Features of a block's text, whatever its language."""
    n = len(block.text)
    return [
        f"length:{min(n.bit_length() // 2, 5)}",
        f"linked:{4 * block.linked // n}",
        f"sentence:{block.text[-1] in '.!?。…'}",
        f"rights:{'©' in block.text}",
    ]


@dataclass
class ChainModel:
    """Weights for main text by feature, and by the labels of neighbours."""

    weights: dict[str, float]
    steps: list[list[float]]

    def __post_init__(self):
        self._places: dict[tuple, float] = {}

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels of a page's blocks, 1 for main text."""
        weight = self.weights.get
        (stay0, go1), (go0, stay1) = self.steps
        best0 = best1 = 0.0
        back = []
        for i, block in enumerate(blocks):
            if block.within not in self._places:
                if len(self._places) > 50_000:
                    self._places.clear()
                self._places[block.within] = sum(weight(f, 0.0) for f in _place_features(block.within))
            own = self._places[block.within] + sum(weight(f, 0.0) for f in _text_features(block))
            if i:
                from0, from1 = best0 + go1 > best1 + stay1, best0 + stay0 >= best1 + go0
                back.append((not from1, not from0))
                best0, best1 = max(best0 + stay0, best1 + go0), max(best0 + go1, best1 + stay1) + own
            else:
                best1 = own
        label = int(best1 > best0)
        out = [label]
        for pair in reversed(back):
            label = int(pair[label])
            out.append(label)
        return out[::-1] if blocks else []


def train(pages: list[list[Block]], labels: list[list[int]], steps: int = 100) -> ChainModel:
    """Maximise the labels' likelihood given the pages by gradient ascent (Adam)."""
    names: dict[str, int] = {}
    longest = max(map(len, pages))
    rows, columns = [], []
    y = np.full((len(pages), longest), -1)
    for p, (blocks, own) in enumerate(zip(pages, labels)):
        y[p, : len(own)] = own
        for t, block in enumerate(blocks):
            for f in _place_features(block.within) + _text_features(block):
                rows.append(p * longest + t)
                columns.append(names.setdefault(f, len(names)))
    x = np.zeros((len(pages) * longest, len(names)), np.float32)
    x[rows, columns] = 1
    there = y >= 0
    w, step = np.zeros(len(names)), np.zeros((2, 2))
    pairs = there[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    moments = [np.zeros(w.size + 4), np.zeros(w.size + 4)]
    for turn in range(1, steps + 1):
        own = np.zeros((len(pages), longest, 2))
        own[:, :, 1] = (x @ w.astype(np.float32)).reshape(y.shape)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            move = np.logaddexp(ahead[:, t - 1, 0, None] + step[0], ahead[:, t - 1, 1, None] + step[1])
            ahead[:, t] = np.where(there[:, t, None], move + own[:, t], ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        for t in range(longest - 2, -1, -1):
            after = own[:, t + 1] + behind[:, t + 1]
            move = np.logaddexp(step[:, 0] + after[:, 0, None], step[:, 1] + after[:, 1, None])
            behind[:, t] = np.where(there[:, t + 1, None], move, 0)
        main = np.where(there, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]), 0)
        joint = np.exp(ahead[:, :-1, :, None] + step + (own + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.concatenate(((np.where(there, y, 0) - main).ravel().astype(np.float32) @ x, (seen - (joint * pairs[:, :, None, None]).sum((0, 1))).ravel()))
        slope = slope / len(pages) - 3e-4 * np.concatenate((w, step.ravel()))
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        change = 0.1 * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-8)
        w, step = w + change[:-4], step + change[-4:].reshape(2, 2)
    return ChainModel({name: float(w[i]) for name, i in names.items()}, step.tolist())


def page_model(pages: int = LEARNED_PAGES, seed: int = 3) -> ChainModel:
    """A model for common page layouts."""
    rng = random.Random(seed)
    chains = [leaf_blocks(labelled_page(rng)) for _ in range(pages)]
    return train(chains, [[int(b.text[0] == "m") for b in blocks] for blocks in chains])


def main_text(model: ChainModel, html: str) -> str:
    """A page's main text, one line per block."""
    blocks = leaf_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, model.labels(blocks)) if label)


def extract_main_text(pages: DataFrame, model: ChainModel | None = None) -> DataFrame:
    """Main text of every whole page: ``page_id, url, text, n_chars``.

    A null or empty page, and one without main text, gives an empty text. One row
    per row of ``pages``; columns other than ``page_id, url, html`` are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or page_model())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(shared.value, h or "") for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {type_of(pages, 'page_id')}, url string, text string, n_chars long"
    )
