"""Main text of web pages by boosted trees over the nodes of the page tree.

A model gives each node the odds that its subtree holds article text.  The
decision for a page is the likeliest set of answers in which no node says yes
below a parent that says no; the text runs of the nodes that say yes are the
main text.
"""

from __future__ import annotations

import functools
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.llm import page_layouts, page_tree
from ledgerlens.llm.boosted_trees import BoostedTrees

TRAINING_PAGES = 1000
"""Labelled pages the model is fitted on."""

MARK = "\ue000"
"""A private-use character that starts the article text of labelled pages."""
BATCH_NODES = 20_000


def training_nodes(pages: int = TRAINING_PAGES, first_seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Features and answers of all nodes with text of labelled pages."""
    rows, answers = [], []
    for seed in range(first_seed, first_seed + pages):
        nodes, runs = page_tree.parse(page_layouts.labelled_page(seed, MARK))
        own = [any(MARK in runs[r] for r in node.runs) for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            own[nodes[i].parent] |= own[i]
        some = [i for i, node in enumerate(nodes) if node.text]
        rows.append(page_tree.features(nodes)[some])
        answers.append(np.array(own, float)[some])
    return np.concatenate(rows), np.concatenate(answers)


@functools.lru_cache(maxsize=1)
def fitted_model() -> bytes:
    """The model fitted on the built-in labelled layouts; always the same."""
    return pickle.dumps(BoostedTrees().fit(*training_nodes()))


def decide(nodes: list[page_tree.Node], log_odds: np.ndarray) -> list[bool]:
    """The likeliest yes/no answers with every yes below a yes.

    With log-odds o, a yes of a node is worth o more than a no.  From the
    leaves up, a subtree whose best answers are worth nothing says no.
    """
    worth = log_odds.tolist()
    for i in range(len(nodes) - 1, 0, -1):
        if worth[i] > 0:
            worth[nodes[i].parent] += worth[i]
    answers = [worth[0] > 0]
    for i in range(1, len(nodes)):
        answers.append(worth[i] > 0 and answers[nodes[i].parent])
    return answers


def extract(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main texts, one block per line; empty where a page has none."""
    texts: list[str] = []
    parsed: list = []

    def finish() -> None:
        if not parsed:
            return
        odds = model.log_odds(np.concatenate([page_tree.features(nodes) for nodes, _ in parsed]))
        at = 0
        for nodes, runs in parsed:
            own = odds[at : at + len(nodes)].copy()
            at += len(nodes)
            own[[node.text == 0 for node in nodes]] = 0  # nothing to decide
            answers = decide(nodes, own)
            kept = sorted(r for node, yes in zip(nodes, answers, strict=True) if yes for r in node.runs)
            texts.append("\n".join(runs[r] for r in kept))
        parsed.clear()

    waiting = 0
    for page in pages:
        parsed.append(page_tree.parse(page or ""))
        waiting += len(parsed[-1][0])
        if waiting >= BATCH_NODES:
            finish()
            waiting = 0
    finish()
    return texts


@functools.lru_cache(maxsize=1)
def _loaded(model: bytes) -> BoostedTrees:
    return pickle.loads(model)


def main_text(html: Column | str, model: bytes | None = None) -> Column:
    """Main text of an HTML column; null and empty pages give an empty text."""
    fitted = fitted_model() if model is None else model

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array(extract(pages.to_pylist(), _loaded(fitted)), pa.string())

    return text(html)
