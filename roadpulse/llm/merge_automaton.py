"""A tokenizer's merges compiled into one deterministic automaton over its tokens.

The automaton reads tokens, and accepts exactly the token sequences that merging
would produce. It starts with one arc per symbol from every state. Each merge
``u v -> uv``, in order of priority, adds a gadget: wherever an arc ``u`` starts,
an arc ``uv`` starts too, and the state reached by ``u`` loses its arc ``v``. A
state is thus known by the last token read. A token made later inherits the arcs
of its right part, and is inherited wherever its left part was an arc, so each
gadget removes one range of tokens from one range of states when both are
numbered with newer tokens first. That keeps the tables small: about as many
entries as there are ways to extend a token, not tokens squared.

Every prefix of a word has exactly one accepted sequence, so encoding walks the
word once and keeps the last token of each prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

START = -1


def _numbered(parent: np.ndarray, made: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """Preorder number of each token in the forest of ``parent`` with newest children first, subtree sizes, and children by age."""
    size, children = np.ones(len(parent), np.int64), [[] for _ in parent]
    for token in np.argsort(made, kind="stable"):
        if parent[token] >= 0:
            children[parent[token]].append(int(token))
    for token in np.argsort(-made, kind="stable"):
        if parent[token] >= 0:
            size[parent[token]] += size[token]
    place, following = np.zeros(len(parent), np.int64), 0
    for token in np.flatnonzero(parent < 0):
        place[token], following = following, following + size[token]
    for token in np.argsort(made, kind="stable"):
        at = place[token] + 1
        for child in reversed(children[token]):
            place[child] = at
            at += size[child]
    return place, size, children


@dataclass
class MergeAutomaton:
    """Transition tables. Symbols are the tokens that no merge makes."""

    removed: np.ndarray  #: sorted bounds of the ranges of arcs that each state lacks, as state * tokens + place
    place: np.ndarray  #: each token's number in those ranges
    edges: np.ndarray  #: spelling tree: sorted node * tokens + symbol
    targets: np.ndarray  #: node that each edge leads to
    spelled: np.ndarray  #: token spelled by each node, or -1
    length: np.ndarray  #: symbols in each token

    @classmethod
    def compile(cls, tokens: int, merges: list[tuple[int, int, int]]) -> MergeAutomaton:
        """Build the tables from (left, right, made) ids in order of priority; each token may be made once."""
        left, right = np.full(tokens, -1), np.full(tokens, -1)
        made = np.full(tokens, -1)
        dead, gadgets, rules = set(), {}, [[] for _ in range(tokens)]
        for k, (u, v, uv) in enumerate(merges):
            if made[uv] >= 0 or uv in (u, v) or made[u] >= k or made[v] >= k:
                raise ValueError(f"token {uv} is made twice or before its parts")
            left[uv], right[uv], made[uv] = u, v, k
        after_place, after_size, after_children = _numbered(right, made)
        arc_place, arc_size, arc_children = _numbered(left, made)

        def end_of_newer(token: int, k: int, place: np.ndarray, size: np.ndarray, children: list[list[int]]) -> int:
            """End of the range of ``token`` and all that came from its children made at ``k`` or later."""
            for child in children[token]:
                if made[child] >= k:
                    return place[child] + size[child]
            return place[token] + 1

        # The time at which a state's inherited arcs were copied bounds the gadgets it inherits.
        for k, (u, v, uv) in enumerate(merges):
            if u in dead or v in dead or cls._lost(u, v, left, right, made, gadgets):
                dead.add(uv)
                continue
            gadgets[u, v] = k
            rules[u].append((k, arc_place[v], end_of_newer(v, k, arc_place, arc_size, arc_children)))
        removed = []
        by_state = [np.array(r, np.int64).reshape(-1, 3) for r in rules]
        for token in range(tokens):
            spans, x, before = [], token, len(merges)
            while x >= 0:
                own = by_state[x]
                spans.append(own[: np.searchsorted(own[:, 0], before), 1:])
                before, x = made[x], right[x]
            spans = np.concatenate(spans)
            if len(spans):
                # Ranges are nested or apart: keep the outer ones.
                spans = spans[np.lexsort((-spans[:, 1], spans[:, 0]))]
                outer = np.ones(len(spans), bool)
                outer[1:] = spans[1:, 0] >= np.maximum.accumulate(spans[:, 1])[:-1]
                removed.append((spans[outer] + token * (tokens + 1)).ravel())
        removed = np.concatenate(removed) if removed else np.zeros(0, np.int64)
        return cls(removed, arc_place, *cls._spelling_tree(tokens, left, right, made, dead))

    @staticmethod
    def _lost(u: int, v: int, left: np.ndarray, right: np.ndarray, made: np.ndarray, gadgets: dict) -> bool:
        """Whether an earlier gadget removed the arc ``v`` from the state after ``u``, so that the merge never happens."""
        x, x_until = u, np.inf
        while x >= 0:
            y, y_until = v, np.inf
            while y >= 0:
                k = gadgets.get((x, y), np.inf)
                if k < x_until and k <= y_until:
                    return True
                y_until, y = made[y], left[y]
            x_until, x = made[x], right[x]
        return False

    @staticmethod
    def _spelling_tree(tokens: int, left: np.ndarray, right: np.ndarray, made: np.ndarray, dead: set) -> tuple:
        spelling = {int(t): (int(t),) for t in np.flatnonzero(made < 0)}
        for token in np.argsort(made, kind="stable"):
            if made[token] >= 0:
                spelling[int(token)] = spelling[left[token]] + spelling[right[token]]
        nodes, spelled = {}, [-1]
        for token, symbols in spelling.items():
            if token in dead:
                continue
            node = 0
            for symbol in symbols:
                key = node * tokens + symbol
                if key not in nodes:
                    nodes[key] = len(spelled)
                    spelled.append(-1)
                node = nodes[key]
            spelled[node] = token
        edges = np.array(sorted(nodes), np.int64)
        targets = np.array([nodes[key] for key in edges.tolist()], np.int64)
        length = np.array([len(spelling[t]) for t in range(tokens)], np.int64)
        return edges, targets, np.array(spelled, np.int64), length

    def has_arc(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether ``token`` may follow the last tokens ``state``; anything may follow START."""
        key = state * (len(self.place) + 1) + self.place[token]
        return (np.searchsorted(self.removed, key, "right") % 2 == 0) | (state == START)

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words, given as symbols and each word's offsets in them, and the ids' offsets."""
        starts, ends = offsets[:-1], offsets[1:]
        word_end = np.repeat(ends, ends - starts)
        # All tokens that occur anywhere in the words, by start.
        at, node, found = np.arange(len(symbols)), np.zeros(len(symbols), np.int64), []
        step = 0
        while len(at):
            key = node * len(self.place) + symbols[at + step]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            known = self.edges[edge] == key
            at, node = at[known], self.targets[edge[known]]
            token = self.spelled[node]
            found.append((at[token >= 0], token[token >= 0]))
            step += 1
            more = at + step < word_end[at]
            at, node = at[more], node[more]
        at, token = (np.concatenate(part) for part in zip(*found, strict=True)) if found else (symbols, symbols)
        depth = at - np.repeat(starts, ends - starts)[at] if len(at) else at
        order = np.argsort(depth, kind="stable")
        at, token, steps = at[order], token[order], np.searchsorted(depth[order], np.arange(depth.max(initial=-1) + 2))
        # last[i + j]: last token of the first i symbols of word j. One step for each place in a word, for all words.
        last = np.full(len(symbols) + len(starts), START)
        shift = np.repeat(np.arange(len(starts)), ends - starts)
        begin = at + shift[at]
        for first, end in zip(steps[:-1], steps[1:], strict=True):
            here, arc = begin[first:end], token[first:end]
            taken = self.has_arc(last[here], arc)
            last[here[taken] + self.length[arc[taken]]] = arc[taken]
        # Read the tokens from each word's end.
        word, place, out = np.arange(len(starts)), ends + np.arange(len(starts)), []
        word, place = word[ends > starts], place[ends > starts]
        while len(word):
            token = last[place]
            out.append((word, token))
            place = place - self.length[token]
            more = place > starts[word] + word
            word, place = word[more], place[more]
        if not out:
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        word, token = (np.concatenate(part[::-1]) for part in zip(*out, strict=True))
        order = np.argsort(word, kind="stable")
        return token[order], np.searchsorted(word[order], np.arange(len(offsets)))
