"""Batch byte-pair encoding using a single depth-first traversal of a trie of words.

Removing the last token of an encoding yields the encoding of the remaining prefix, so only the last
token of each prefix needs to be stored. It is the unique token ending at that position that is
compatible with the preceding token (BPE keeps the two separate). Words with a common prefix reuse
this computation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from campaign_engine.errors import ModelError

# Byte-level symbols are below this code point; word-final symbols are offset by it.
_WORD_END_SHIFT = 0x400

_NO_MERGE_RANK = 1 << 62

# Nodes of the path-compressed trie are lists so that edges can be split in place.
_LABEL, _CHILDREN, _WORD = range(3)


class MergeTable:
    """The merge rules of a byte-level BPE vocabulary, in priority order."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        word_end: str = "",
    ):
        self._word_end = word_end
        self._n_ids = max(ids.values()) + 1
        self._ranks: dict[int, int] = {}
        self._made_at = [-1] * self._n_ids
        self._halves = [(-1, -1)] * self._n_ids

        id_to_text = {ids[token]: token for token in ids if len(token) == 1}
        id_to_text |= {ids[s + word_end]: self._spell(s) for s in id_to_text.values()}
        seen = set(id_to_text)
        for rank, (first, second) in enumerate(merges):
            left, right, token = ids[first], ids[second], ids[first + second]
            if not seen.issuperset((left, right)):
                raise ModelError(
                    f"Merge {rank} uses a token that only a later merge makes."
                )
            seen.add(token)
            # Skip unreachable merges: earlier merges never leave their two tokens adjacent.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                self._ranks[left * self._n_ids + right] = self._made_at[token] = rank
                self._halves[token] = left, right
                id_to_text[token] = id_to_text[left] + id_to_text[right]

        # Map each token prefix to the (token, length) pairs that are its suffixes, longest first.
        tokens = {text: (token, len(text)) for token, text in id_to_text.items()}
        self._endings = {
            prefix: tuple(
                tokens[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in tokens
            )
            for prefix in {text[:n] for text in tokens for n in range(len(text) + 1)}
        }

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids of each distinct word. Words must be non-empty and byte-level."""
        root: dict[str, list] = {}
        max_length = 0
        for word in words:
            _insert(root, self._spell(word), word)
            max_length = max(max_length, len(word))

        suffix_tokens = self._endings
        is_compatible = self._stay_apart
        encodings = {}
        # For each prefix on the current path: its last token and that token's start offset.
        last_token = [0] * (max_length + 1)
        token_start = [0] * (max_length + 1)
        stack = [(node, 0, "") for node in root.values()]
        while stack:
            (label, children, word), depth, suffix = stack.pop()
            for symbol in label:
                depth += 1
                suffix += symbol
                while suffix not in suffix_tokens:
                    suffix = suffix[1:]
                for token, length in suffix_tokens[suffix]:
                    if length == depth or is_compatible(
                        last_token[depth - length], token
                    ):
                        break
                last_token[depth], token_start[depth] = token, depth - length
            if children:
                stack += [(child, depth, suffix) for child in children.values()]
            if word is not None:
                ids = encodings[word] = []
                while depth:
                    ids.append(last_token[depth])
                    depth = token_start[depth]
                ids.reverse()
        return encodings

    def _spell(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT) if self._word_end else word
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have a
        merge that precedes the one just undone. On equal ranks, the leftmost merge applies first.
        """
        ranks = self._ranks
        token_ranks = self._made_at
        pairs = self._halves
        min_rank = _NO_MERGE_RANK
        while ranks.get(left * self._n_ids + right, _NO_MERGE_RANK) >= min_rank:
            if token_ranks[left] > token_ranks[right]:
                min_rank, left = token_ranks[left], pairs[left][1]
            elif token_ranks[right] >= 0:
                min_rank = token_ranks[right] + 1
                right = pairs[right][0]
            else:
                return True
        return False


def _insert(children: dict[str, list], key: str, word: str) -> None:
    while (node := children.get(key[0])) is not None:
        label = node[_LABEL]
        prefix_len = len(label)
        if not key.startswith(label):
            prefix_len = 1
            while prefix_len < len(key) and key[prefix_len] == label[prefix_len]:
                prefix_len += 1
            child = [label[prefix_len:], node[_CHILDREN], node[_WORD]]
            node[:] = label[:prefix_len], {label[prefix_len]: child}, None
        if prefix_len == len(key):
            node[_WORD] = word
            return
        children, key = node[_CHILDREN], key[prefix_len:]
    children[key[0]] = [key, {}, word]
