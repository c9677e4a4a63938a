"""Slow, pure Python reference implementations of the jobs that cannot be expressed in SQL."""

import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from html.parser import HTMLParser
from pathlib import PurePosixPath
from urllib.parse import urljoin, urlsplit

from tests.support.tables import read_table

KINDS = ("empresas", "socios")
WHITESPACE = " \t\n\v\f\r"


def links(page):
    urls = []

    class LinkParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            hrefs = [value or "" for name, value in attrs if name == "href"]
            if tag == "a" and hrefs and hrefs[0] != "../":
                urls.append(urljoin(page["url"], hrefs[0]))

    LinkParser().feed(page["html"] or "")
    return urls


def read_successful_fetches(data_dir):
    """Return the successful index page fetches, oldest first."""
    pages = [
        page
        for page in read_table(data_dir, "index_pages")
        if page["http_status"] == 200
    ]
    return sorted(pages, key=lambda page: (page["fetched_at"], page["fetch_id"]))


def get_latest_pages(data_dir):
    return {page["url"]: page for page in read_successful_fetches(data_dir)}.values()


def parse_site_and_month(url):
    match = re.fullmatch(r"(.*/)([0-9]{4}-[0-9]{2})/", url)
    return match and match.groups()


def get_months_by_site(data_dir):
    months_by_site = defaultdict(set)
    for page in get_latest_pages(data_dir):
        if not parse_site_and_month(page["url"]):
            suffixes = (link.rstrip("/")[-7:] for link in links(page))
            months_by_site[page["url"]] = {
                suffix for suffix in suffixes if re.match("[0-9]{4}-[0-9]{2}", suffix)
            }
    return months_by_site


def listed_archives(page):
    """Count the page's archive links by (base_url, ano_mes, file_name, kind)."""
    site_and_month = parse_site_and_month(page["url"])
    names = (
        [PurePosixPath(urlsplit(link).path).name for link in links(page)]
        if site_and_month
        else []
    )
    return Counter(
        (*site_and_month, name, kind)
        for name in names
        for kind in KINDS
        if re.fullmatch(kind + r"[\w-]*\.zip", name.lower())
    )


def catalog(data_dir):
    return sum(map(listed_archives, get_latest_pages(data_dir)), Counter())


def get_request_statuses(data_dir):
    """Yield (request, status, available) for each load request."""
    months = get_months_by_site(data_dir)
    files = defaultdict(set)
    for site, month, name, kind in catalog(data_dir):
        files[site, month, kind].add(name)
    for request in read_table(data_dir, "load_requests"):
        site, month = request["base_url"], request["ano_mes"]
        checks = [("month", month, months[site])]
        checks += [
            (kind, request[f"{kind}_zip"], files[site, month, kind]) for kind in KINDS
        ]
        failures = (
            (f"{check_name}_missing", ", ".join(sorted(available)))
            for check_name, requested, available in checks
            if requested not in available
        )
        yield request, *next(failures, ("ok", None))


def members(content):
    """Return each file member's bytes by name, or None if the archive is missing or corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            entries = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return None
    return {name: data for name, data in entries if not name.endswith("/")}


def encoding_of(data):
    return "UTF-8" if data.decode(errors="ignore").encode() == data else "ISO-8859-1"


def decode_lines(data, encoding="UTF-8"):
    return [line.decode(encoding, "replace") for line in data.splitlines()]


def get_latest_downloads(data_dir):
    downloads = read_table(data_dir, "zip_downloads")
    downloads.sort(key=lambda row: (row["downloaded_at"], row["download_id"]))
    return {row["url"]: row for row in downloads}


def get_servable_downloads(data_dir):
    """Yield (request, kind, download) for both archives of each request that can be served."""
    latest_by_url = get_latest_downloads(data_dir)
    for request, status, _ in get_request_statuses(data_dir):
        if status == "ok":
            month_url = f"{request['base_url']}{request['ano_mes']}/"
            downloads = {
                kind: latest_by_url.get(month_url + request[f"{kind}_zip"])
                for kind in KINDS
            }
            if all(
                download and members(download["content"])
                for download in downloads.values()
            ):
                yield from (
                    (request, kind, download) for kind, download in downloads.items()
                )


def parse_line(line):
    """Return the line's fields and whether it has an unterminated quote."""
    fields, in_quotes = [""], False
    for token in re.findall(r'\\"|.', line, re.DOTALL):
        if token == '"':
            in_quotes = not in_quotes
        elif token == ";" and not in_quotes:
            fields.append("")
        else:
            fields[-1] += token[-1]
    return fields, in_quotes


def parse_records(lines, n_fields):
    """Yield the first ``n_fields`` fields of each non-blank line, with None for empty or missing ones."""
    for line in lines:
        if line.strip(WHITESPACE):
            padded = parse_line(line)[0] + [""] * n_fields
            yield tuple(field or None for field in padded[:n_fields])


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def find_similar_pairs(texts, max_distance):
    """Return (left, right, distance) for text pairs within ``max_distance`` edits, with left < right."""
    candidates = (
        (left, right, edit_distance(left, right))
        for left in texts
        for right in texts
        if left < right and abs(len(left) - len(right)) <= max_distance
    )
    return [pair for pair in candidates if pair[2] <= max_distance]


class Graph:
    def __init__(self, edges):
        self.targets = defaultdict(set)
        for source, target in edges:
            self.targets[source].add(target)

    def distances(self, start):
        """Return the shortest path length from ``start`` to each reachable node."""
        distance_by_node, queue = {start: 0}, [start]
        for node in queue:
            for target in self.targets[node]:
                if target not in distance_by_node:
                    distance_by_node[target] = distance_by_node[node] + 1
                    queue.append(target)
        return distance_by_node


def find_connected_components(nodes, edges):
    graph = Graph([*edges, *(edge[::-1] for edge in edges)])
    components, visited = set(), set()
    for node in nodes:
        if node not in visited:
            component = frozenset(graph.distances(node))
            components.add(component)
            visited |= component
    return components
