"""Load the input tables as in-memory Python objects."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

from tests.brute.dom import NULL_ELEMENT, parse

PLACEHOLDERS = (
    "Nome não encontrado",
    "Nome do journal não encontrado",
    "Revista não encontrada",
    "Título não encontrado",
    "Link não encontrado",
    "Data não encontrada",
    "Prazo não claramente definido",
    "Prazo não encontrado na descrição inicial",
    "Não há prazo de submissão",
    "Não há prazo de submissão claramente definido",
    "Resumo não encontrado",
    "Resumo não disponível",
    "Erro ao acessar o link",
    "No type",
    "No title",
    "No link",
    "No summary",
    "No deadline",
)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def concat_url(base_url, href):
    return None if href is None else base_url + href


class Archive:
    def __init__(self, folder, captures=None):
        self.folder = folder
        if captures is None:
            captures = list(
                {
                    capture.capture_id: capture for capture in self.table("captures")
                }.values()
            )
            for capture in captures:
                capture.ok = capture.status == 200 and capture.html is not None
                capture.dom = parse(capture.html)
        self.captures = sorted(
            captures, key=lambda capture: (capture.fetched_at, capture.capture_id)
        )
        self.ok_captures = [capture for capture in self.captures if capture.ok]
        self.latest = {capture.url: capture for capture in self.captures}
        self.pages = {
            url: capture
            for url, capture in self.latest.items()
            if capture.html is not None
        }
        self.sites = {site.site_id: site for site in self.table("sites")}
        self.targets = sorted(
            self.table("crawl_targets"), key=lambda target: target.target_id
        )
        self.lists = {row.target_id: row.body or "" for row in self.table("watchlists")}

    def table(self, name):
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def where(self, predicate):
        return Archive(
            self.folder, [capture for capture in self.captures if predicate(capture)]
        )

    def dom(self, url, must_be_ok=False):
        page = self.pages.get(url)
        return page.dom if page and (page.ok or not must_be_ok) else NULL_ELEMENT

    def base(self, row):
        return self.sites[row.site_id].base_url if row.site_id in self.sites else ""

    def layout(self, row):
        return self.sites[row.site_id].layout if row.site_id in self.sites else None

    def of_job(self, job):
        return [target for target in self.targets if target.job == job]

    def listed(self, target_id):
        lines = self.lists.get(target_id, "").replace("\r", "\n").split("\n")
        return [line.strip() for line in lines if line.strip()]

    def entries(self, target):
        if target.job == "watchlist":
            return self.listed(target.target_id)
        return (
            []
            if target.start_url is None
            else [target.start_url + "1" * (target.job == "search")]
        )

    def sheet_values(self):
        def normalize_cell(cell):
            if not isinstance(cell, str):
                return cell
            return None if cell.strip() in PLACEHOLDERS else cell.strip() or None

        rows = {(row.sheet_id, row.row_no): row for row in self.table("sheet_rows")}
        return [
            Row(**{name: normalize_cell(cell) for name, cell in vars(row).items()})
            for row in rows.values()
        ]


@cache
def load(folder):
    return Archive(folder)
