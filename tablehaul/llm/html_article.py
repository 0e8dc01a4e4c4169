"""Extract the article from a page by aligning it with the slots of its host's wrapper (the inferred site template).

The article body is the element whose slots contain the most prose that varies between pages. This is measured across
the whole host, so a short article still outranks a long sidebar or a large comment section. The site's element names
(tags, roles, classes and IDs) resolve the remaining cases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

from tablehaul.llm.html_tokens import TextBlock, is_furniture, tokenize_html
from tablehaul.llm.html_wrappers import (
    SLOT,
    Term,
    align_terms,
    checksum,
    build_page_expression,
)

# Tags and role, class or ID keywords that identify article content and prose.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_SUBHEADINGS = frozenset(("h2", "h3"))
_BYLINE_TAGS = frozenset(("h4", "h5", "h6"))

# A text is boilerplate if at least this fraction of its slot's texts recur on other pages.
_BOILERPLATE_THRESHOLD = 0.7


class SiteTemplate:
    """A host's wrapper, with its terms indexed in traversal order. The root acts as the slot for whole pages.

    Each entry in ``histogram_rows`` holds a slot index, an occurrence count, and the number of distinct texts with that
    count in the slot. If omitted, the wrapper's own counts are used.
    """

    def __init__(self, wrapper: Term, histogram_rows: Iterable[Sequence[int]] = ()):
        self.wrapper = wrapper
        terms = list(wrapper.terms())
        self._numbers = {id(term): index for index, term in enumerate(terms)}
        self._tallies = {}
        for slot_index, count, num_texts in histogram_rows:
            self._tallies.setdefault(id(terms[slot_index]), {})[count] = num_texts

    @cached_property
    def prose(self) -> dict[int, list[Term]]:
        """The prose slots of each element, across all of the host's pages."""
        nodes = _AlignedTerm(self.wrapper, self.wrapper, None).within()
        return {
            id(node.known): [slot.known for slot in node.prose_slots()]
            for node in nodes
        }

    def number(self, slot: Term) -> int | None:
        return self._numbers.get(id(slot))

    def tally(self, slot: Term) -> dict[int, int]:
        """Return a slot's histogram, mapping each occurrence count to the number of distinct texts with that count."""
        return self._tallies.get(id(slot)) or Counter(slot.seen.values())

    def texts_of(self, expression: Term) -> list[tuple[int, int, int]]:
        """Return (slot index, checksum, count) for each text on a page, in deterministic order."""
        texts, stack = [], [(expression, self.wrapper)]
        while stack:
            term, wrapper_term = stack.pop()
            texts += [
                (self.number(wrapper_term), text_checksum, count)
                for text_checksum, count in term.seen.items()
            ]
            stack += [
                (child, wrapper_child)
                for child, wrapper_child in _align_with_wrapper(term, wrapper_term)
                if wrapper_child
            ]
        return texts


def extract_article_text(
    page: str, site: SiteTemplate | None = None, counts: Iterable[Sequence[int]] = ()
) -> str:
    """Return the article's text blocks, one per line. Without ``site``, the page's own expression is the wrapper.

    A site built with histogram rows requires ``counts``: each recurring text's index in `SiteTemplate.texts_of`, paired
    with its host-wide occurrence count.
    """
    tokens = tokenize_html(page)
    expression = build_page_expression(tokens)
    blocks = [token for token in tokens if isinstance(token, TextBlock)]
    return _ArticleExtractor(
        expression, blocks, site or SiteTemplate(expression), counts
    ).article()


def _align_with_wrapper(
    term: Term, wrapper_term: Term
) -> list[tuple[Term, Term | None]]:
    """Pair each child of ``term`` with the aligned child of ``wrapper_term``, or None if it has no match."""
    if not term.parts:
        return []
    if wrapper_term.any_order:
        by_label = {child.label: child for child in wrapper_term.parts}
        return [(child, by_label.get(child.label)) for child in term.parts]
    return [
        (child, wrapper_child)
        for wrapper_child, child in align_terms(wrapper_term.parts, term.parts)
        if child
    ]


class _AlignedTerm:
    """A tree node pairing a term of the page expression with its aligned wrapper term, ``known``.

    ``is_prose`` is true if the node is body text of its parent, such as a paragraph or list, rather than a container.
    """

    __slots__ = ("term", "known", "parent", "tag", "words", "parts", "tags", "is_prose")

    def __init__(self, term: Term, wrapper_term: Term, parent: _AlignedTerm | None):
        self.term = term
        self.known = wrapper_term
        self.parent = parent
        self.words = term.label.split()
        self.tag = self.words[0]
        self.parts = [
            _AlignedTerm(child, wrapper_child or child, self)
            for child, wrapper_child in _align_with_wrapper(term, wrapper_term)
        ]
        self.tags = {self.tag}.union(*(child.tags for child in self.parts))
        if all(child.tag == SLOT for child in self.parts):
            self.is_prose = (
                self.tag == SLOT or self.tag in _PROSE_TAGS or wrapper_term.repeated
            )
        else:
            self.is_prose = (
                self.tags - {SLOT} <= _PROSE_TAGS and not {"li", "p"} <= self.tags
            )

    def is_furniture(self) -> bool:
        return is_furniture(self.words, self.tags)

    def is_header(self) -> bool:
        return "header" in self.words

    def is_at_headline(self) -> bool:
        """Return whether this element contains a headline alongside other children, or directly follows one."""
        siblings = self.parent.parts if self.parent else [self]
        neighbors = [
            *siblings[: siblings.index(self)][-1:],
            *(self.parts if len(self.known.parts) > 1 else ()),
        ]
        return any(
            "h1" in node.tags and "p" not in node.tags and len(node.known.parts) == 1
            for node in neighbors
        )

    def lineage(self) -> Iterator[_AlignedTerm]:
        node = self
        while node:
            yield node
            node = node.parent

    def within(self) -> Iterator[_AlignedTerm]:
        """Yield this node and its descendants, skipping boilerplate elements but keeping headlines inside headers."""
        yield self
        for child in self.parts:
            if not child.is_furniture():
                yield from child.within()
            elif child.is_header() and "h1" in child.tags:
                yield from (
                    node
                    for node in child.within()
                    if "h1" in (node.tag, node.parent.tag)
                )

    def prose_slots(self) -> Iterator[_AlignedTerm]:
        """Yield this element's own prose slots, excluding those of nested containers."""
        for child in self.parts:
            if child.tag == SLOT:
                yield child
            elif child.is_prose and not child.is_furniture():
                yield from child.prose_slots()


class _ArticleExtractor:
    def __init__(
        self,
        expression: Term,
        blocks: list[TextBlock],
        site: SiteTemplate,
        counts: Iterable[Sequence[int]],
    ):
        self._matches = list(_AlignedTerm(expression, site.wrapper, None).within())
        self._blocks = blocks
        self._site = site
        texts = site.texts_of(expression) if counts else []
        self._counts = {texts[index][:2]: count for index, count in counts}
        self._copies = sum(
            self._times(site.wrapper, page_checksum)
            for page_checksum in expression.seen
        )

    def article(self) -> str:
        body = max(
            (node for node in self._matches if not node.is_prose), key=self._weight
        )
        container = _find_article_container(body)
        block_indices = self._running_text(body)
        last_body_index = max(block_indices, default=-1)
        for slot in container.within():
            if slot.tag == SLOT and not (
                min(slot.term.blocks) > last_body_index and _is_in_comment(slot, body)
            ):
                block_indices.update(self._fresh_blocks(slot))
        if "h1" not in container.tags:
            block_indices.update(
                self._headline_and_lead(min(block_indices, default=len(self._blocks)))
            )
        return "\n".join(self._blocks[index].text for index in sorted(block_indices))

    def _weight(self, container: _AlignedTerm) -> float:
        """Score a container by its non-boilerplate prose length per instance, averaged across the host.

        An adjacent headline and a label such as "article" each triple the score; being in a repeated element halves it.
        """
        slots = self._site.prose.get(id(container.known)) or [
            slot.known for slot in container.prose_slots()
        ]
        prose_chars = sum(
            (slot.chars - slot.link_chars) * (1.01 - self._stock_share(slot))
            for slot in slots
        )
        score = (
            prose_chars
            / container.known.uses
            * (3 if container.is_at_headline() else 1)
        )
        if any(node.known.repeated for node in container.lineage()):
            score /= 2
        return 3 * score + 1 if _has_article_label(container) else score

    def _running_text(self, body: _AlignedTerm) -> set[int]:
        """Return the indices of blocks marked up like the main body text, even if they are links or recur elsewhere."""
        slots = list(body.prose_slots())
        main_slot = max(
            slots,
            key=lambda slot: slot.known.chars - slot.known.link_chars,
            default=None,
        )
        if (
            main_slot is None
            or not _has_article_label(body)
            and not any(map(self._fresh_blocks, slots))
        ):
            return set()
        prose_labels = {"p", "h1", "h2", "h3", "blockquote", "pre"} | (
            {main_slot.parent.term.label} - {"div", "td", "li", "page"}
        )
        return {
            index
            for slot in slots
            if slot.parent.term.label in prose_labels
            for index in slot.term.blocks
        }

    def _fresh_blocks(self, slot: _AlignedTerm) -> list[int]:
        """Return the indices of a slot's non-boilerplate blocks, or an empty list if the slot is a navigation menu."""
        wrapper_term, blocks = slot.known, self._blocks
        if 2 * wrapper_term.link_chars > wrapper_term.chars and slot.parent.tag != "h1":
            return []
        count_threshold = self._copies + 2
        if self._stock_share(wrapper_term) < _BOILERPLATE_THRESHOLD:
            count_threshold = max(
                count_threshold, _BOILERPLATE_THRESHOLD * self._site.wrapper.uses
            )
        return [
            index
            for index in slot.term.blocks
            if self._times(wrapper_term, checksum(blocks[index].text)) < count_threshold
        ]

    def _headline_and_lead(self, first_body_index: int) -> list[int]:
        """Return the block indices of the last headline before the body and the paragraphs between the two."""
        preceding_blocks = sorted(
            (index, slot.parent.tag)
            for slot in self._matches
            if slot.tag == SLOT
            and slot.parent.tag in ("h1", "p")
            and not self._may_name_site(slot)
            for index in self._fresh_blocks(slot)
            if index < first_body_index
        )
        headline_index = max(
            (index for index, tag in preceding_blocks if tag == "h1"),
            default=first_body_index,
        )
        return [index for index, _ in preceding_blocks if index >= headline_index]

    def _may_name_site(self, slot: _AlignedTerm) -> bool:
        is_constant = sum(self._site.tally(slot.known).values()) == 1
        return (
            is_constant
            and any(node.is_header() for node in slot.lineage())
            and not _has_article_label(slot)
        )

    def _stock_share(self, slot: Term) -> float:
        """Return the fraction of a slot's texts that recur. Repeats on this page or its exact copies do not count."""
        occurrences = {
            count: count * num_texts
            for count, num_texts in self._site.tally(slot).items()
        }
        return sum(
            total for count, total in occurrences.items() if count > self._copies
        ) / max(sum(occurrences.values()), 1)

    def _times(self, slot: Term, text_checksum: int) -> int:
        """Return how often one of this page's texts occurs in the given slot across the host."""
        return self._counts.get(
            (self._site.number(slot), text_checksum)
        ) or slot.seen.get(text_checksum, 1)


def _has_article_label(container: _AlignedTerm) -> bool:
    return any(
        not _ARTICLE_WORDS.isdisjoint(node.words) for node in container.lineage()
    )


def _find_article_container(body: _AlignedTerm) -> _AlignedTerm:
    """Return the nearest enclosing ``<article>``, falling back to the body or the parent of its repeated sections."""
    section_container = next(
        node
        for node in body.lineage()
        if not (node.tag == "section" and node.known.repeated)
    )
    return next(
        (node for node in body.lineage() if node.tag == "article"), section_container
    )


def _is_in_comment(slot: _AlignedTerm, body: _AlignedTerm) -> bool:
    """Return whether a slot is outside the body, in repeated containers that form their own list or have bylines."""
    body_ancestors = set(body.lineage())
    *_, branch = (node for node in slot.lineage() if node not in body_ancestors)

    def is_comment(node: _AlignedTerm) -> bool:
        is_record = (
            node.known.repeated
            and not node.is_prose
            and node.tag in ("article", "div", "li")
        )
        has_byline = any(
            child.label not in _PROSE_TAGS - _BYLINE_TAGS for child in node.known.parts
        )
        is_in_separate_list = node is not branch and node.tag != "li"
        return (
            is_record
            and node.tags.isdisjoint(_SUBHEADINGS)
            and (has_byline or is_in_separate_list)
        )

    return any(map(is_comment, branch.within()))
