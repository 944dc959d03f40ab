"""A skip-chain conditional random field over the words of documents.

Words next to each other share a potential, as in a linear chain, and so do distant
words that are the same or similar. Labels therefore agree across a document. The
graph has loops, so marginals come from loopy belief propagation, and the weights
from pseudo-likelihood, which needs no inference.

All documents of a batch form one graph without links between them, so each step
is a few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 300
RATE = 0.1
SHRINK = 1e-4
ROUNDS = 40
DAMPING = 0.3
SETTLED = 1e-3


@dataclass
class Words:
    """Words to label: their traits, one row each, and links by kind as pairs of places.

    ``known`` holds labels given in advance, -1 where there is none.
    """

    traits: np.ndarray
    links: list[np.ndarray]
    known: np.ndarray


@dataclass
class Weights:
    """``traits``: trait by label. ``links``: for each kind of link, label by label."""

    traits: np.ndarray
    links: np.ndarray


def links_between(groups: np.ndarray) -> np.ndarray:
    """Pairs of places with the same group, each linked to the next one only; 0 is no group.

    That many words are alike costs one link for each, not one for each pair.
    """
    order = np.argsort(groups, kind="stable")
    order = order[groups[order] != 0]
    alike = groups[order[1:]] == groups[order[:-1]]
    return np.stack([order[:-1][alike], order[1:][alike]], axis=1)


def _shares(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit(words: Words, labels: int) -> Weights:
    """Weights that make each known label likely, given the word and the labels linked to it.

    Every word counts twice, once without traits but the first. Otherwise traits
    alone would explain the labels and links would learn nothing.
    """
    given = words.known >= 0
    one_hot = np.zeros((len(given), labels))
    one_hot[given, words.known[given]] = 1
    # Labels of linked words, from each side of the links.
    around = []
    for pairs in words.links:
        before, after = np.zeros_like(one_hot), np.zeros_like(one_hot)
        np.add.at(before, pairs[:, 1], one_hot[pairs[:, 0]])
        np.add.at(after, pairs[:, 0], one_hot[pairs[:, 1]])
        around.append((before[given], after[given]))
    traits, want = words.traits[given].astype(float), one_hot[given]
    bare = np.zeros_like(traits)
    bare[:, :1] = traits[:, :1]
    parts = [np.zeros((traits.shape[1], labels)), np.zeros((len(words.links), labels, labels))]
    if not len(traits):
        return Weights(*parts)
    speed = [np.zeros_like(p) for p in parts]
    scale = [np.zeros_like(p) for p in parts]
    for step in range(1, STEPS + 1):
        slopes = [SHRINK * p for p in parts]
        linked = sum(b @ m + a @ m.T for (b, a), m in zip(around, parts[1], strict=True))
        for seen in (traits, bare):
            error = (_shares(seen @ parts[0] + linked) - want) / (2 * len(want))
            slopes[0] += seen.T @ error
            for k, (before, after) in enumerate(around):
                slopes[1][k] += before.T @ error + error.T @ after
        for part, slope, v, s in zip(parts, slopes, speed, scale, strict=True):
            v += 0.1 * (slope - v)
            s += 0.01 * (slope**2 - s)
            part -= RATE * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Weights(*parts)


def marginals(words: Words, weights: Weights) -> np.ndarray:
    """The probability of each label of each word, by loopy belief propagation."""
    labels = weights.traits.shape[1]
    own = words.traits @ weights.traits
    given = np.flatnonzero(words.known >= 0)
    own[given] = -1e3
    own[given, words.known[given]] = 0
    # Each link carries messages both ways; the second half mirrors the first.
    sources = np.concatenate([p[:, 0] for p in words.links] + [p[:, 1] for p in words.links])
    targets = np.concatenate([p[:, 1] for p in words.links] + [p[:, 0] for p in words.links])
    kinds = np.repeat(np.arange(len(words.links)), [len(p) for p in words.links])
    ways = np.concatenate([weights.links[kinds], weights.links[kinds].transpose(0, 2, 1)])
    half = len(kinds)
    sent = np.zeros((2 * half, labels))

    def heard() -> np.ndarray:
        return own + np.stack(
            [np.bincount(targets, weights=sent[:, k], minlength=len(own)) for k in range(labels)], axis=1
        )

    for _ in range(ROUNDS if half else 0):
        rest = heard()[sources] - np.roll(sent, half, axis=0)
        new = np.logaddexp.reduce(rest[:, :, None] + ways, axis=1)
        new -= np.logaddexp.reduce(new, axis=1)[:, None]
        change = np.abs(new - sent).max()
        sent = DAMPING * sent + (1 - DAMPING) * new
        if change < SETTLED:
            break
    return _shares(heard())
