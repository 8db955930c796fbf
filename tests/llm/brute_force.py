"""Pure Python reference implementations of selected corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from html.parser import HTMLParser


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(words, min_words=24, min_periods=3):
    """Return (start, length, period) for every periodic run by checking every period at every position."""
    runs = []
    for period in range(1, len(words) // min_periods + 1):
        match_mask = bytes(map(str.__eq__, words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_periods * period) - period), match_mask
        ):
            run_words = words[match.start() : match.end() + period]
            if not any(
                run_words[shift:] == run_words[:-shift] for shift in range(1, period)
            ):
                runs.append((match.start(), len(run_words), period))
    return sorted(runs)


def get_max_exponent_run(runs):
    return max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)


def collapse_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def is_one_edit_apart(word, other):
    if len(word) == len(other):
        return sum(map(str.__ne__, word, other)) == 1
    shorter, longer = sorted([word, other], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_spelling_groups(words, min_length=7, min_count=2, ratio=10):
    """Group spelling variants by enumerating the single-character edits of every word.

    Return (word, preferred form, root, count, neighbour count, preferred form's count) tuples.
    """
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = {word: set() for word in counts}
    for word in counts:
        edits = {
            word[:i] + letter + word[i + 1 :]
            for i in range(len(word))
            for letter in ["", *alphabet]
        }
        for other in filter(counts.get, edits - {word}):
            neighbours[word].add(other)
            neighbours[other].add(word)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def induce_wrapper(pages, seed_page, min_pages=5):
    """Return the content slot and template node IDs for pages that share one structure.

    Each page is a list of blocks, and each block is a list of lines. Nodes are numbered in document order.
    """
    other_pages, candidates, template_nodes, node_id = (
        [page for page in pages if page != seed_page],
        [],
        [],
        1,
    )
    for block, lines in enumerate(seed_page):
        match_counts = [
            sum(page[block][i] == line for page in other_pages)
            for i, line in enumerate(lines)
        ]
        constant_chars = sum(
            count * len(line) for count, line in zip(match_counts, lines)
        )
        varying_chars = (
            sum(len(line) for page in other_pages for line in page[block])
            - constant_chars
        )
        candidates.append(
            (
                -varying_chars
                - (varying_chars > constant_chars)
                * constant_chars
                / len(other_pages) ** 2,
                node_id,
                varying_chars,
                constant_chars,
            )
        )
        template_nodes += [
            i
            for i, count in enumerate(match_counts, node_id + 1)
            if count >= max(min_pages - 1, 0.8 * len(other_pages))
        ]
        node_id += 1 + len(lines)
    _, slot, varying_chars, constant_chars = min(candidates)
    if 10 * varying_chars <= max(candidate[3] for candidate in candidates):
        return None, None
    return slot, template_nodes if varying_chars > constant_chars else []


class ReferencePageParser(HTMLParser):
    """Extract the title, meta tags, links and visible text from a well-formed HTML page."""

    INLINE = "a b code em i img input label small span strong sub sup time u".split()
    UNSEEN = "button iframe noscript script select style svg textarea title".split()

    def __init__(self, html):
        super().__init__()
        self.description = {"Title": None, "Metas": [], "Links": []}
        self.lines = [""]
        self.unseen = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        if tag == "meta":
            self.description["Metas"].append(attributes)
        elif tag in ("a", "img", "link") and (
            url := attributes.get("href") or attributes.get("src")
        ):
            self.description["Links"].append({"tag": tag, "url": url})
        if tag in self.UNSEEN:
            self.unseen.append(tag)
        elif tag not in self.INLINE:
            self.lines.append("")

    def handle_endtag(self, tag):
        if tag in self.unseen:
            self.unseen.remove(tag)
        elif tag not in self.INLINE:
            self.lines.append("")

    def handle_data(self, data):
        if self.unseen == ["title"]:
            self.description["Title"] = " ".join(data.split())
        elif not self.unseen:
            self.lines[-1] += data

    def text(self):
        return "\n".join(" ".join(line.split()) for line in self.lines if line.strip())
