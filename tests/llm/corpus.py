"""Small test corpora. All prose, junk and corrupted text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"

SYLLABLES = {
    "en": "th he in er an re ing wh ly ed".split(),
    "de": "sch ung ein ich ge ü ß keit tz au".split(),
    "fr": "eau é oi ment que è le ç ier ou".split(),
    "el": "κα το ης μα πο λη σε νο".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\tWORDS ",
    "\n\nthree small words\n",
    "ÉCOLE\xa0été 😀 \x00 \x1f \x85 İ ß",
    "a  b   c \n d\xa0 e　   f <|endoftext|> it's  <|endoftext|>",
    "x" * 70_000,
    "again " * 400,
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = [
    *[
        "row",
        "document",
        "node",
        "root",
        "bucket",
        "score",
        "size",
        "kept",
        "line",
        "lines",
    ],
    *[
        "key",
        "whole",
        "position",
        "label",
        "spans",
        "ids",
        "vector",
        "c",
        "s",
        "a.b",
        "c d",
    ],
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class TextGenerator(random.Random):
    def words(self, n_words, language="en"):
        syllables = SYLLABLES[language]
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4)))
            for _ in range(n_words)
        ]

    def prose(self, n_words, language="en"):
        words = self.words(n_words, language)
        sentences = []
        while words:
            length = self.randint(4, 14)
            sentences.append(
                " ".join(words[:length]).capitalize() + self.choice([". ", ".\n"])
            )
            words = words[length:]
        return "".join(sentences).rstrip()

    def junk(self, n_words):
        words = self.words(n_words)
        return self.choice(
            [
                " ".join(word + self.choice(["###", "$$$", "***"]) for word in words),
                " ".join(f"{word.upper()}!!" for word in words),
                " | ".join(words),
                " ".join(words[:1] * n_words),
            ]
        )

    def mistyped(self, text, n_edits):
        for _ in range(n_edits):
            pos = self.randrange(len(text))
            text = (
                text[:pos]
                + self.choice(["", "q", "😀", f"q{text[pos]}"])
                + text[pos + 1 :]
            )
        return text


def with_edge_case_rows(texts):
    """Return (id, text) rows plus edge-case texts, null ids, a duplicate id and a duplicate row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (None, texts[1]),
        (None, "nobody wrote this"),
        (2, "a second text"),
        rows[3],
    ]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_table(base_dir, name, rows, schema_ddl, n_files=1):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    path = Path(base_dir, f"{name}.parquet")
    path.mkdir()
    for index in range(n_files):
        part = pa.Table.from_pylist(records[index::n_files], schema)
        pq.write_table(part, path / f"part-{index}.parquet")
    return str(path)


def groups(nodes, has_edge):
    """Map each node to its connected component, using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left in components:
        for right in components:
            if components[left] is not components[right] and has_edge(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]
