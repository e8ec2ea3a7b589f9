"""A slow, single-machine reference implementation of page extraction, used to verify the Spark jobs.

It shares no code with the library: it builds a tree with the standard library's HTML parser and applies
each rule with plain loops.
"""

import datetime
import math
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

SITE = "https://example.org"
MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
SIGNUP_PATTERN = r"s'est inscrit(e?) sur Example le\s*([0-9]{1,2}) (\w+) ([0-9]{4})"
VOID_ELEMENTS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None" = None
    children: list = field(default_factory=list)

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def classes(self):
        return self.attributes.get("class", "").split()

    def is_a(self, tag, classes="", **attributes):
        return (
            self.tag == tag
            and all(name in self.classes() for name in classes.split())
            and all(
                self.attributes.get(name) == value for name, value in attributes.items()
            )
        )

    def find(self, tag, classes="", **attributes):
        return [
            node
            for node in self.walk()
            if isinstance(node, Node) and node.is_a(tag, classes, **attributes)
        ]

    def above(self, tag, classes="", **attributes):
        if self.parent is None:
            return []
        parent_match = (
            [self.parent] if self.parent.is_a(tag, classes, **attributes) else []
        )
        return parent_match + self.parent.above(tag, classes, **attributes)

    def text(self):
        return "".join(node for node in self.walk() if isinstance(node, str))

    def tidy_text(self, separator=""):
        return separator.join(
            node.strip()
            for node in self.walk()
            if isinstance(node, str) and node.strip()
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {})

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_endtag(self, tag):
        self.current.children.append(None)
        for node in [self.current, *self.current.above(tag)]:
            if node.tag == tag:
                self.current = node.parent
                return

    def handle_comment(self, data):
        self.current.children.append(None)

    def handle_data(self, data):
        siblings = self.current.children
        if self.current.tag in ("script", "style"):
            return
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)


def parse_html_tree(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def parse_long_or_zero(digits):
    return int(digits) if digits and int(digits) < 2**63 else 0


def make_date_or_none(year, month, day):
    try:
        return datetime.date(year, month, day)
    except ValueError:
        return None


def profile_cells(html):
    """Extract the raw text fields from a profile page."""
    root = parse_html_tree(html)
    nodes = list(root.walk())

    def find_text_after(caption, tag, classes):
        following = nodes[nodes.index(caption) :] if caption in nodes else []
        return next(
            (
                n.text()
                for n in following
                if isinstance(n, Node) and n.is_a(tag, classes)
            ),
            None,
        )

    def is_history_row(row):
        tables = row.above("table", "table middle_aligned my-0")
        return any(table.above("div", "resolution_container_table") for table in tables)

    evolution_divs = [
        div
        for div in root.find("div")
        if div.classes() == ["g-col-12", "basic_container", "p-1"]
    ]
    history = [row.find("td") for row in root.find("tr") if is_history_row(row)]
    return {
        "name_raw": next((span.text() for span in root.find("span", "fw-bold")), None),
        "score_raw": find_text_after("Score", "td", "myvalue"),
        "exercises_raw": find_text_after("Exercices", "div", "progress_nb"),
        "problems_raw": find_text_after("Problèmes", "div", "progress_nb"),
        "evolution_text": evolution_divs[0].tidy_text() if evolution_divs else None,
        "history": [
            {
                "points_raw": cells[0].tidy_text(),
                "date_raw": cells[1].tidy_text(),
                "label": cells[3].tidy_text(" "),
            }
            for cells in history
            if len(cells) >= 4
        ],
    }


def parse_profile_fields(cells):
    """Parse the three counters, the signup date and the gender."""
    raw_counters = [
        cells[name] or "" for name in ("score_raw", "exercises_raw", "problems_raw")
    ]
    counters = [
        parse_long_or_zero("".join(char for char in text if char in "0123456789"))
        for text in raw_counters
    ]
    signup_matches = re.findall(SIGNUP_PATTERN, cells["evolution_text"] or "")
    if not signup_matches:
        return (*counters, None, "unknown")
    feminine_suffix, day, month, year = max(signup_matches, key=lambda match: match[0])
    month_number = MONTHS.index(month.lower()) + 1 if month.lower() in MONTHS else 0
    return (
        *counters,
        make_date_or_none(int(year), month_number, int(day)),
        "female" if feminine_suffix else "male",
    )


def solves(cells):
    """Return a page's deduplicated solves as (date, year, points, type) tuples."""
    return list(parse_solves_by_key(cells).values())


def parse_solves_by_key(cells):
    """Map each deduplication key (raw date, label prefix, points) to its first solve, skipping invalid dates."""
    solves_by_key = {}
    for row in cells["history"]:
        date_match = re.match("([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", row["date_raw"])
        day = date_match and make_date_or_none(
            2000 + int(date_match[3]), int(date_match[2]), int(date_match[1])
        )
        numbers = (
            re.findall("[0-9]+", row["points_raw"]) if "+" in row["points_raw"] else []
        )
        points = parse_long_or_zero(numbers[0]) if numbers else 0
        event_type = "problem" if re.search("Problème ?#", row["label"]) else "exercise"
        if day:
            solves_by_key.setdefault(
                (row["date_raw"], row["label"][:80], points),
                (day, day.year, points, event_type),
            )
    return solves_by_key


class ExpectedCrawl:
    """Expected extraction results for a list of fetches."""

    def __init__(self, fetches):
        self.fetches = sorted(
            fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
        )
        self.pages = {
            fetch["url"]: fetch for fetch in self.fetches if fetch["status"] == 200
        }
        self.sizes = [size for url in self.pages if (size := self._size(url))]
        self.urls = [
            (country, page, f"{SITE}/users?country={country}&page={page}&title=0")
            for country, _, page_count, _ in self.sizes
            for page in range(1, page_count + 1)
        ]
        self.directory = sorted(
            row for listing in self.urls for row in self._listed(*listing)
        )
        self.cells = {}
        self.members = []
        self.activity = []
        for country, _, _, listing_name, link in self.directory:
            if link in self.pages and link not in self.cells:
                cells = self.cells[link] = profile_cells(self.pages[link]["html"])
                name = (
                    listing_name
                    if cells["name_raw"] is None
                    else cells["name_raw"].strip()
                )
                self.members.append((link, name, country, *parse_profile_fields(cells)))
                self.activity += [
                    (link, name, country, *solve) for solve in solves(cells)
                ]

    def _size(self, url):
        url_match = re.fullmatch(
            re.escape(SITE) + r"/users\?country=(0|[1-9][0-9]*)&page=1&title=0", url
        )
        if not url_match or int(url_match[1]) >= 2**63:
            return None
        country = url_match[1]
        root = parse_html_tree(self.pages[url]["html"])
        options = [
            option
            for option in root.find("option", value=country)
            if option.above("select", id="country")
        ]
        member_counts = (
            re.findall(r"\(([0-9]{1,9})\)", options[0].tidy_text(" "))
            if options
            else []
        )
        if member_counts:
            return (
                int(country),
                int(member_counts[0]),
                max(math.ceil(int(member_counts[0]) / 50), 1),
                False,
            )
        hrefs = [
            link.attributes.get("href", "")
            for link in root.find("a")
            if link.above("ul", "pagination")
        ]
        page_matches = [
            re.findall("[?&]page=([0-9]+)", href)
            for href in hrefs
            if "country=" in href and country in href
        ]
        valid_page_numbers = [
            [int(digits) for digits in matches if len(digits) <= 9]
            for matches in page_matches
        ]
        page_count = max(
            (numbers[0] for numbers in valid_page_numbers if numbers), default=1
        )
        return int(country), 50 * page_count, page_count, True

    def _listed(self, country, page, url):
        tables = (
            parse_html_tree(self.pages[url]["html"]).find("table", id="users_table")
            if url in self.pages
            else []
        )
        for position, row in enumerate(tables[0].find("tr") if tables else []):
            for cell in row.find("td")[1:2]:
                hrefs = [
                    link.attributes["href"]
                    for link in cell.find("a")
                    if "href" in link.attributes
                ]
                if position and hrefs:
                    prefix = "" if hrefs[0].startswith("http") else SITE
                    yield country, page, position, cell.tidy_text(), prefix + hrefs[0]
