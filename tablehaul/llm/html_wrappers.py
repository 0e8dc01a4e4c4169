"""Wrappers: union-free regular expressions over the tokens of a host's pages (Crescenzi, Mecca and Merialdo, 2001).

A single page becomes an expression by collapsing its tandem repeats (runs of similar elements) into repeated groups.
Aligning two expressions produces one that matches both: differing texts become a slot, and terms found in only one
become optional. Wrappers can be aligned with each other, so tasks can learn from subsets of a host independently.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import xxhash

from tablehaul.llm.html_tokens import CLOSE, TextBlock, Token

SLOT = "#text"

# Maximum terms in a repeat unit and in a sequence. A longer sequence becomes (a? b? ...)+, which allows any order.
_WIDEST_SQUARE, _LONGEST = 4, 40

# Maximum terms per wrapper; the rarest are pruned. A page with a pruned term falls back to its own statistics for it.
MAX_TERMS = 2000

# Layout elements that are ambiguous without a class, and the depth to which their contents are compared instead.
_BARE_LAYOUT = ("article", "div", "table", "td", "tr")
_COMPARED_LEVELS = 4

Span = tuple[int, int]


@dataclass(slots=True)
class Term:
    """An element with its child ``parts``, or a text slot, together with its observed statistics.

    ``groups`` are the spans of parts that repeat together. ``seen`` counts the checksums of a slot's texts; at the
    root it counts those of whole pages. It is empty when a wrapper's texts are counted separately. In a single-page
    expression, a slot also lists the indices of its text ``blocks``.
    """

    label: str
    parts: list[Term] = field(default_factory=list)
    groups: Sequence[Span] = ()
    any_order: bool = False
    optional: bool = False
    repeated: bool = False
    uses: int = 1
    chars: int = 0
    link_chars: int = 0
    seen: dict[int, int] = field(default_factory=dict)
    blocks: list[int] = field(default_factory=list)

    def __str__(self) -> str:
        """Format the term in regular expression notation."""
        parts = [str(part) for part in self.parts]
        for start, end in self.groups:
            parts[start], parts[end - 1] = "(" + parts[start], parts[end - 1] + ")+"
        text = SLOT if self.label == SLOT else f"<{self.label}>{''.join(parts)}</>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text

    def terms(self) -> Iterator[Term]:
        yield self
        for part in self.parts:
            yield from part.terms()


def checksum(text: str) -> int:
    """Return a 63-bit hash, which fits in a bigint and makes collisions unlikely on a host with millions of pages."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def build_page_expression(tokens: Sequence[Token]) -> Term:
    """Build the expression for a single page from its tokens."""
    stack, checksums = [Term("page")], []
    for token in tokens:
        if token is CLOSE:
            _collapse_tandem_repeats(stack.pop())
        elif isinstance(token, TextBlock):
            checksums.append(checksum(token.text))
            slot = Term(
                SLOT,
                chars=len(token.text),
                link_chars=token.link_chars,
                seen={checksums[-1]: 1},
            )
            slot.blocks.append(len(checksums) - 1)
            stack[-1].parts.append(slot)
        else:
            stack[-1].parts.append(Term(token))
            stack.append(stack[-1].parts[-1])
    stack[0].seen[checksum(str(checksums))] = 1
    _collapse_tandem_repeats(stack[0])
    return stack[0]


def strip_texts(expression: Term) -> Term:
    """Drop per-text data, keeping only the structure and totals, whose size does not grow with the page count."""
    for term in expression.terms():
        term.seen, term.blocks = {}, []
    return expression


def generalize(target: Term, source: Term) -> None:
    """Generalize ``target`` in place to also match ``source``, which is consumed and must not be reused."""
    target.optional |= source.optional
    target.repeated |= source.repeated
    target.uses += source.uses
    target.chars += source.chars
    target.link_chars += source.link_chars
    target.blocks += source.blocks
    for text_checksum, count in source.seen.items():
        target.seen[text_checksum] = target.seen.get(text_checksum, 0) + count
    if target.any_order or source.any_order:
        target.parts += source.parts
        _allow_any_order(target)
    elif target.parts or source.parts:
        _resolve_mismatches(target, source)


def align_terms(
    left: Sequence[Term], right: Sequence[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences by label, preferring more similar pairs. Unmatched terms are paired with None."""
    if [term.label for term in left] == [term.label for term in right]:
        return list(zip(left, right, strict=True))
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            scores[i][j] = max(scores[i + 1][j], scores[i][j + 1])
            if left[i].label == right[j].label:
                scores[i][j] = max(
                    scores[i][j],
                    scores[i + 1][j + 1] + 1 + _path_similarity(left[i], right[j]),
                )
    pairs, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        skip_left = i < len(left) and scores[i][j] == scores[i + 1][j]
        skip_right = not skip_left and scores[i][j] == scores[i][j + 1]
        pairs.append((None if skip_right else left[i], None if skip_left else right[j]))
        i, j = i + (not skip_right), j + (not skip_left)
    return pairs


def trim(wrapper: Term) -> Term:
    """Prune a wrapper's rarest terms so that at most `MAX_TERMS` remain."""
    use_counts = sorted((term.uses for term in wrapper.terms()), reverse=True)
    threshold = use_counts[MAX_TERMS] if len(use_counts) > MAX_TERMS else 0
    for term in wrapper.terms():
        term.blocks = []
        if any(part.uses <= threshold for part in term.parts):
            term.parts = [part for part in term.parts if part.uses > threshold]
            _allow_any_order(term)
    return wrapper


def to_json(wrapper: Term) -> str:
    def serialize_term(term: Term) -> list:
        flags = (term.any_order, term.optional, term.repeated)
        counts = (term.uses, term.chars, term.link_chars)
        return [
            term.label,
            term.parts,
            term.groups,
            *flags,
            *counts,
            list(term.seen.items()),
        ]

    return json.dumps(trim(wrapper), default=serialize_term, separators=(",", ":"))


def from_json(text: str) -> Term:
    def deserialize_term(label: str, parts: list, groups: list, *rest) -> Term:
        return Term(
            label,
            [deserialize_term(*part) for part in parts],
            list(map(tuple, groups)),
            *rest[:-1],
            dict(rest[-1]),
        )

    return deserialize_term(*json.loads(text))


def _path_similarity(left: Term, right: Term) -> float:
    """Return the Jaccard similarity of two elements' text paths."""
    left_paths = _collect_text_paths(left, _COMPARED_LEVELS)
    right_paths = _collect_text_paths(right, _COMPARED_LEVELS)
    return len(left_paths & right_paths) / len(left_paths | right_paths)


def _collect_text_paths(term: Term, max_depth: int) -> set[tuple]:
    """Collect label paths up to ``max_depth``, each ending in a flag for whether its text is mostly links."""
    if not max_depth or not term.parts:
        return {(2 * term.link_chars > term.chars,)}
    return {
        (part.label, *path)
        for part in term.parts
        for path in _collect_text_paths(part, max_depth - 1)
    }


def _collapse_tandem_repeats(element: Term) -> None:
    """Collapse each run of similar parts, then each run of similar part sequences, into one repeated instance."""
    if len(element.parts) < 2:
        return
    for widths in ((1,), range(2, _WIDEST_SQUARE + 1)):
        parts, collapsed, groups, index = element.parts, [], [], 0
        while index < len(parts):
            width = next(
                (
                    width
                    for width in widths
                    if _repeats_at(parts[index : index + width], parts, index + width)
                ),
                0,
            )
            unit = parts[index : index + max(width, 1)]
            index += len(unit)
            while width and _repeats_at(unit, parts, index):
                for term, repeat in zip(
                    unit, parts[index : index + width], strict=True
                ):
                    generalize(term, repeat)
                index += width
            unit[0].repeated |= width == 1
            groups += [(len(collapsed), len(collapsed) + width)] * (width > 1)
            collapsed += unit
        element.parts, element.groups = collapsed, groups
    if len(element.parts) > _LONGEST:
        _allow_any_order(element)


def _repeats_at(unit: Sequence[Term], parts: Sequence[Term], index: int) -> bool:
    """Return whether ``unit`` repeats at ``index``. Bare layout elements must also have similar contents."""
    return index + len(unit) <= len(parts) and all(
        term.label == candidate.label
        and (term.label not in _BARE_LAYOUT or _path_similarity(term, candidate) > 0.5)
        for term, candidate in zip(unit, parts[index : index + len(unit)], strict=True)
    )


def _resolve_mismatches(target: Term, source: Term) -> None:
    pairs = align_terms(target.parts, source.parts)
    spans = []
    for side, term in enumerate((target, source)):
        if term.groups:
            indices = [index for index, pair in enumerate(pairs) if pair[side]]
            spans += [
                (indices[start], indices[end - 1] + 1) for start, end in term.groups
            ]
    target.parts = [left or right for left, right in pairs]
    for left, right in pairs:
        if left and right:
            generalize(left, right)
        else:
            (left or right).optional = True
    target.groups = _merge_overlapping_groups(spans, target.parts)
    if len(target.parts) > _LONGEST:
        _allow_any_order(target)


def _merge_overlapping_groups(spans: list[Span], parts: Sequence[Term]) -> list[Span]:
    """Merge overlapping groups, marking the parts outside their overlap as optional."""
    merged = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            prev_start, prev_end = merged.pop()
            for part in (
                *parts[prev_start:start],
                *parts[min(end, prev_end) : max(end, prev_end)],
            ):
                part.optional = True
            start, end = prev_start, max(end, prev_end)
        merged.append((start, end))
    return merged


def _allow_any_order(element: Term) -> None:
    by_label = {}
    for part in element.parts:
        part.optional = True
        if by_label.setdefault(part.label, part) is not part:
            generalize(by_label[part.label], part)
    element.parts, element.any_order = list(by_label.values()), True
    element.groups = [(0, len(by_label))] if by_label else []
