"""Match a single page against its host's template. Runs on the executors."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import accumulate
from typing import NamedTuple

from tailback.llm.html_tokens import BOILERPLATE_TAGS, TABLE_TAGS, Element, Page, Token

ROOT = 0

_ARTICLE_BONUS = 4
_UNKNOWN_SLOT_DISCOUNT = 4
_STALE_RATIO = 4
# Matches entire text blocks that introduce adverts, reader comments or lists of other pages.
_CAPTION_PATTERN = re.compile(
    r"""(?: advert(?:isement)? | sponsored(?:\ (?:content|links?))?
        | (?:\d+\ |reader\ )?(?:comments|replies)(?:\ \(\d+\))? | 1\ (?:comment|reply)
        | leave\ a\ (?:comment|reply) | related\ (?:articles|posts|stories) | share\ this ):?""",
    re.IGNORECASE | re.VERBOSE,
)


class ClassMember(NamedTuple):
    """A token's equivalence class, its index within that class, and the class's statistics."""

    class_id: int
    index: int
    size: int
    pages: int
    repeats: bool


class Template:
    """A host's equivalence `classes`, keyed by token, and its `slots` statistics, keyed by place."""

    def __init__(self, classes: Iterable[dict] = (), slots: Iterable[dict] = ()):
        self.members = {
            token: ClassMember(
                entry["class_id"],
                i,
                len(entry["tokens"]),
                entry["pages"],
                entry["repeats"],
            )
            for entry in classes
            for i, token in enumerate(entry["tokens"])
        }
        self.slots = {slot["place"]: slot for slot in slots}

    def nesting(self, token_keys: Iterable[int]) -> dict[int, int | None]:
        """Map each class on a page to its parent class, or to None if it is invalid on that page.

        A valid class is ordered (its tokens always appear in the same sequence) and nested (it lies
        between two consecutive tokens of any enclosing class). If two classes interleave, the less
        frequent one is invalid.
        """
        members = [self.members[key] for key in token_keys if key in self.members]
        seen_counts, invalid_ids = Counter(), set()
        for member in members:
            if member.index != seen_counts[member.class_id] % member.size:
                invalid_ids.add(member.class_id)
            seen_counts[member.class_id] += 1
        parents, stack = {}, []
        for member in members:
            if member.class_id in invalid_ids:
                continue
            if member.index == 0:
                parents[member.class_id] = stack[-1].class_id if stack else ROOT
                stack.append(member)
            while (
                member.class_id not in invalid_ids
                and stack[-1].class_id != member.class_id
            ):
                invalid_ids.add(min(stack[-1], member, key=lambda m: m.pages).class_id)
                stack = [m for m in stack if m.class_id not in invalid_ids]
            if member.class_id not in invalid_ids and member.index == member.size - 1:
                stack.pop()
        return parents | dict.fromkeys(invalid_ids)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the boilerplate elements and their descendants.

    Page wrappers, which contain the headline and most of the text, are exempt.
    """
    cum_chars = list(accumulate((token.unlinked for token in page.tokens), initial=0))
    cum_headlines = list(
        accumulate((token.element.tag == "h1" for token in page.tokens), initial=0)
    )

    def is_wrapper(element: Element) -> bool:
        start, end = element.span.start, element.span.stop
        may_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        has_most_text = 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
        return may_wrap and has_most_text and cum_headlines[end] > cum_headlines[start]

    boilerplate = set()
    for element in page.elements:
        if element.parent in boilerplate or (
            element.is_furniture and not is_wrapper(element)
        ):
            boilerplate.add(element)
    return boilerplate


def _find_enclosing_articles(page: Page) -> dict[Element, Element]:
    """Map each element to its closest `<article>` (itself or an ancestor), if it has one."""
    articles = {}
    for element in page.elements:
        if article := (
            element if element.tag == "article" else articles.get(element.parent)
        ):
            articles[element] = article
    return articles


def _get_text_blocks(page: Page, articles: Mapping) -> dict[int, Token]:
    """Return the non-boilerplate text blocks, keyed by token position."""
    # An article may have its own header, in which only the headline counts as article text.
    boilerplate = {
        el for el in _find_boilerplate(page) if el.tag != "h1" or el not in articles
    }
    return {
        pos: t
        for pos, t in enumerate(page.tokens)
        if t.text and t.element not in boilerplate
    }


def compute_block_weights(page: Page) -> dict[int, int]:
    """Weight each block from `_get_text_blocks` for ranking its container as the main slot."""
    articles = _find_enclosing_articles(page)
    return {
        pos: _ARTICLE_BONUS if block.element.container in articles else 1
        for pos, block in _get_text_blocks(page, articles).items()
    }


def _find_main_slot(
    blocks: list[Token], template: Template, articles: Mapping
) -> Element:
    """Return the container with the most page-specific text across the host's pages."""
    unlinked_chars = Counter()
    for block in blocks:
        unlinked_chars[block.element.container] += block.unlinked

    def score_container(container: Element) -> float:
        slot = template.slots.get(container.place)
        chars = (
            slot["new_chars"]
            if slot
            else unlinked_chars[container] / _UNKNOWN_SLOT_DISCOUNT
        )
        return chars * (_ARTICLE_BONUS if container in articles else 1)

    return max(unlinked_chars, key=score_container)


def _find_section_container(
    element: Element, blocks: list[Token], valid_members: Mapping[int, ClassMember]
) -> Element:
    """Return the ancestor holding all sections if `element` is a repeating section, else `element`."""
    headline_containers = {
        block.element.container for block in blocks if block.element.tag == "h1"
    }
    while (
        element not in headline_containers and element.parent and element.parent.parent
    ):
        if element.tag != "section" and not (
            element.role in valid_members and valid_members[element.role].repeats
        ):
            break
        element = element.parent
    return element


def _find_last_slot_block(blocks: Mapping[int, Token], main_slot: Element) -> int:
    """Return the position of the last block whose container has the same role as the main slot."""
    return max(
        pos
        for pos, block in blocks.items()
        if block.element.container.role == main_slot.role
    )


def _find_trailing_records(
    page: Page,
    blocks: Mapping[int, Token],
    main_slot: Element,
    valid_members: Mapping[int, ClassMember],
) -> set[Element]:
    """Return the records after the main slot's text, such as reader comments, and their descendants.

    A record is a separate `<article>`, or a repeating class with fixed text, such as "Reply", in a
    separate list. Sections and table rows are treated as part of the article.
    """
    ancestor_roles, ancestor = set(), main_slot
    while ancestor:
        ancestor_roles.add(ancestor.role)
        ancestor = ancestor.parent
    last_pos = _find_last_slot_block(blocks, main_slot)
    text_members = (
        valid_members[block.key]
        for block in blocks.values()
        if block.key in valid_members
    )
    record_class_ids = {member.class_id for member in text_members if member.repeats}

    def is_record(element: Element) -> bool:
        if (
            element.span.start < last_pos
            or element.tag == "section"
            or element.tag in TABLE_TAGS
        ):
            return False
        member = valid_members.get(element.role)
        starts_record = (
            member is not None
            and member.index == 0
            and member.class_id in record_class_ids
        )
        return element.tag == "article" or (
            starts_record and element.parent.role not in ancestor_roles
        )

    records = set()
    for element in page.elements:
        if element.parent in records or is_record(element):
            records.add(element)
    return records


def _drop_captioned_blocks(
    blocks: dict[int, Token], main_slot: Element
) -> dict[int, Token]:
    """Drop blocks in containers that start with a caption such as "Advertisement" or "3 comments".

    Like the article, these containers have different text on every page. A caption without its own
    container only applies after the main slot's text, where it covers the rest of the enclosing
    element.
    """
    positions = list(blocks)
    filtered_blocks = {}
    skip_until = 0
    first_pos = next(
        pos for pos, block in blocks.items() if block.element.container is main_slot
    )
    last_pos = _find_last_slot_block(blocks, main_slot)

    def find_captioned_end(index: int, container: Element) -> int:
        def get_block_range(element: Element) -> range:
            span = element.span
            return range(
                bisect_left(positions, span.start), bisect_left(positions, span.stop)
            )

        while container.parent and len(get_block_range(container)) == 1:
            container = container.parent
        starts_container = (
            get_block_range(container).start == index
            and first_pos not in container.span
        )
        follows_main_text = (
            positions[index] >= last_pos and positions[index] > first_pos
        )
        return container.span.stop if starts_container or follows_main_text else 0

    for index, (pos, block) in enumerate(blocks.items()):
        container = block.element.container
        may_be_caption = (
            pos >= skip_until
            and block.element.tag != "h1"
            and container.tag not in TABLE_TAGS
        )
        if may_be_caption and _CAPTION_PATTERN.fullmatch(block.text):
            skip_until = find_captioned_end(index, container)
        if pos >= skip_until:
            filtered_blocks[pos] = block
    return filtered_blocks


def _find_stale_containers(
    blocks: Iterable[Token], main_slot: Element, template: Template
) -> set[Element]:
    """Return the containers that mostly hold links or text repeated across pages, such as adverts.

    A container missing from the template is scored by its link density on this page.
    """
    total_chars, unlinked_chars = Counter(), Counter()
    for block in blocks:
        total_chars[block.element.container] += len(block.text)
        unlinked_chars[block.element.container] += block.unlinked

    def get_novelty(container: Element) -> float:
        slot = template.slots.get(container.place)
        return (
            slot["novelty"]
            if slot
            else unlinked_chars[container] / total_chars[container]
        )

    min_novelty = get_novelty(main_slot) / _STALE_RATIO
    return {
        el
        for el in total_chars
        if el.tag not in TABLE_TAGS and get_novelty(el) < min_novelty
    }


def main_text(page: Page, template: Template) -> str:
    """Extract the page's headline and main slot text, excluding static template text."""
    parents = template.nesting(token.key for token in page.tokens)
    members = ((token.key, template.members.get(token.key)) for token in page.tokens)
    valid_members = {
        key: m for key, m in members if m and parents[m.class_id] is not None
    }
    articles = _find_enclosing_articles(page)
    blocks_by_pos = _get_text_blocks(page, articles)
    if not (blocks := list(blocks_by_pos.values())):
        return ""
    main_slot = _find_main_slot(blocks, template, articles)
    region = articles.get(main_slot) or _find_section_container(
        main_slot, blocks, valid_members
    )
    slot_stats = template.slots.get(main_slot.place, {"new_chars": 0})
    stale_containers = _find_stale_containers(blocks, main_slot, template)
    blocks_by_pos = _drop_captioned_blocks(blocks_by_pos, main_slot)
    records = _find_trailing_records(page, blocks_by_pos, main_slot, valid_members)
    content = [blocks_by_pos[pos] for pos in region.span if pos in blocks_by_pos]
    content = [block for block in content if block.element not in records]
    content = [
        block for block in content if block.element.container not in stale_containers
    ]
    if not any(block.element.tag == "h1" for block in content):
        preceding_blocks = (
            block for pos, block in blocks_by_pos.items() if pos < region.span.start
        )
        content = [block for block in preceding_blocks if block.element.tag == "h1"][
            -1:
        ] + content
    # If a host's pages are duplicates of each other, the article itself looks like template text.
    if (
        sum(len(block.text) for block in content if block.key in valid_members)
        < slot_stats["new_chars"]
    ):
        content = [block for block in content if block.key not in valid_members]
    return " ".join(block.text for block in content)
