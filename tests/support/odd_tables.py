"""Small edge-case input tables with many nulls, duplicates, ties and malformed values.

All names, document numbers, sites and corrupt archives are synthetic test data.
"""

import io
import math
import random
import warnings
import zipfile
from datetime import UTC, datetime, timedelta

START = datetime(2025, 3, 9, 5, 15, 0, 999_999, tzinfo=UTC)
SITES = ["https://a.example/pub/", "https://b.example/", "https://c.example/x y/"]

COMPANY_IDS = [f"{number:08d}" for number in range(1, 41)]
RAW_COMPANY_IDS = [
    *COMPANY_IDS[:30],
    None,
    "",
    "  ",
    " 00000002 ",
    "3",
    "00.000.004",
    "\t",
    "123456789",
]
NAMES = [
    *[
        None,
        "",
        " ",
        "ana souza",
        "ANA  SOUZA",
        " Ana\tSouza ",
        "ANA SOUSA",
        "ANA\xa0SOUZA",
    ],
    *[
        "joão weiß",
        "JOAO WEISS",
        "JO�O WEISS",
        'A;B "C"',
        "😀 LTDA",
        "￮ LTDA",
        "X" * 3000,
    ],
    *["João Weiss", "JOÂO WEISS"],
]
CODES = [
    None,
    "",
    " ",
    "\t",
    "2062",
    "2135",
    "206-2",
    "1.5",
    "NJ 49",
    "-7",
    "-",
    "N/D",
    "9" * 11,
]
CAPITALS = [
    *[
        None,
        "",
        " ",
        "0,00",
        "-0,00",
        "1.234,56",
        " 10,5\t",
        "-3",
        "+4",
        "1,5E3",
        ",5",
        "5,",
    ],
    *[
        "7.7",
        "R$ 5",
        "1,2,3",
        "NaN",
        "Infinity",
        "1e999",
        "3d",
        "0x1p3",
        "1_0",
        "1\x01",
        "١٢",
    ],
]
SIZES = [None, "", " ", "01", "03", "03", "03", " 03 ", "3", "05", "00"]
TYPES = [
    None,
    "",
    " ",
    "1",
    "1",
    "2",
    "2",
    "02",
    " 2\t",
    "+2",
    "3",
    "2.0",
    "PF",
    "2\x01",
    "9" * 11,
]
DOCUMENTS = [
    *[
        None,
        "",
        "***123456**",
        "***654321**",
        "***999999**",
        "9" * 14,
        "9" * 15,
        "1999999234",
    ],
    *["99*9999", "00012345600", "123456", "*****", "00000005000199"],
]
RAW_DOCUMENTS = [*DOCUMENTS, "n/d", " ", "99.999.999/9999-99", "***.123.456-**"]
MONTHS = ["2025-07", "2025-08", "2025-09", "2025-10"]
SHARDS = ["1", "01", "", "a/b=c"]

ANCHORS = [
    '<a href="../">up</a>',
    '<a href="..&#47;">up</a>',
    "<A HREF=Empresas2.zip>",
    "<a title='a > b' href='./Socios2.zip'>",
    '<a data-href="no" \n href = "/pub/2025-11/Socios3.zip?v=1&amp;w=2#top">',
    '<a href="EMPRESAS_revis&atilde;o-1.ZIP">',
    '<a href="Sócios1.zip"><a href="Empresas%201.zip"><a href="Empresas1.zip.md5">',
    '<a href="sub/Empresas9.zip/"><a href="VelhasEmpresas1.zip">',
    '<!-- <a href="Empresas77.zip"> --><script>"<a href=\'Socios88.zip\'>"</script>',
    '<style>a[b="<a href=x>"]{}</style><img alt="<a href=Socios66.zip>">',
    '<a name="top"></a><abbr href="no"><a href=""><a href="#top"><a href="?C=N;O=D">',
    '<a href="//other.example/a b"><a href="mailto:x@a.example"><a href="../../x/./y/../z">',
    '<a href="copia-2024-13/"><a href="2025-08/?C=N"><a href="/avisos/2025-01//">',
]


def zipped(members, compression=zipfile.ZIP_DEFLATED):
    """Return ZIP archive bytes built from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def build(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "bronze_empresas": generator.repeated(
            [(*generator.company(), *generator.load()) for _ in range(300)]
        ),
        "bronze_socios": generator.repeated(
            [(*generator.partner(), *generator.load()) for _ in range(900)]
        ),
        "silver_empresas": [
            generator.silver_company(cnpj) for cnpj in [*COMPANY_IDS[5:], None, "3", ""]
        ],
        "silver_socios": generator.repeated(
            [generator.silver_partner() for _ in range(350)]
        ),
        "csv_lines": generator.file_lines(),
        "zip_downloads": generator.downloads(),
        "index_pages": generator.pages(),
        "load_requests": [generator.request(request_id) for request_id in range(120)],
        "zip_reissues": generator.downloads(),
        "partner_filings": [generator.filing(filing_id) for filing_id in range(400)],
    }


class _RowGenerator(random.Random):
    def each(self, *pools):
        return tuple(map(self.choice, pools))

    def repeated(self, rows):
        return rows + self.choices(rows, k=len(rows) // 4)

    def moment(self):
        return START + timedelta(
            minutes=30 * self.randrange(5), microseconds=self.randrange(2)
        )

    def load(self):
        return START + timedelta(hours=self.randrange(3)), *self.each(MONTHS, SHARDS)

    def company(self):
        return self.each(RAW_COMPANY_IDS, NAMES, CODES, CODES, CAPITALS, SIZES)

    def partner(self):
        company_ids = RAW_COMPANY_IDS if self.random() < 0.67 else COMPANY_IDS[7:8]
        return self.each(company_ids, TYPES, NAMES, RAW_DOCUMENTS, [None, "49", " 5"])

    def silver_company(self, cnpj):
        capitals = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -5.0,
            -0.0,
            0.0,
            1.0,
            1.0,
            2.5,
            3.0,
            1e9,
        ]
        sizes = [None, "01", "03", "03", "3", "05"]
        values = self.each(NAMES, [None, 2062, 2062], [None, 49], capitals, sizes)
        return (
            cnpj,
            *values,
            self.moment(),
            self.choice(["2025-05", "2025-06", "2026-01"]),
        )

    def silver_partner(self):
        cnpj, name, role = self.each([*COMPANY_IDS, None], NAMES, [None, "49", " 5"])
        partner_type, document = self.each([None, 1, 2, 2, 3], DOCUMENTS)
        if self.random() < 0.13:
            partner_type = 1
            document = f"{self.randrange(1, 46):08d}000{self.randrange(2)}55"
        month = self.choice(["2025-05", "2025-06", "2025-09", "2026-01"])
        return cnpj, partner_type, name, document, role, self.moment(), month

    def filing(self, filing_id):
        digits = "".join(
            self.choices("0123456789", k=self.choice([10, 11, 11, 14, 14]))
        )
        candidates = [
            digits,
            f" {digits[:-2]}-{digits[-2:]}",
            *(digit * 11 for digit in "019１"),
        ]
        document = self.choice(self.choice([candidates, candidates, RAW_DOCUMENTS]))
        return filing_id, *self.each(RAW_COMPANY_IDS, TYPES), document, self.moment()

    def line(self, values):
        def format_field(value):
            value = value or ""
            if self.random() < 0.4 and not set(value) & set(';"'):
                return value
            return '"' + value.replace('"', '\\"') + '"'

        fields = [
            *map(format_field, values),
            *self.choice([[], [], [""], ['""', "surplus"]]),
        ]
        text = ";".join(fields)
        if self.random() < 0.25:
            return text[: self.randrange(min(len(text), 50))].removesuffix("\\")
        return self.choice([text] * 12 + ["", " \t"])

    def lines(self, kind, n_lines):
        make_record = self.company if kind.startswith("E") else self.partner
        return [self.line(make_record()) for _ in range(n_lines)]

    def file_lines(self):
        suffixes = ["EMPRECSV", "SOCIOCSV", "EMPRECSV", "SOCIOCSV", "EMPRECSV.txt"]
        return [
            (f"{index}.{suffix}", line_no, MONTHS[index % 3], SHARDS[index % 4], line)
            for index, suffix in enumerate(suffixes)
            for line_no, line in enumerate(
                [*self.lines(suffix, 120), '"', 'a;"', '"a;"'], 1
            )
        ]

    def archive(self, kind):
        def make_csv_bytes():
            newline = self.choice(["\n", "\r\n", "\r"])
            text = newline.join(self.lines(kind, self.randrange(12))) + self.choice(
                ["", newline]
            )
            return text.encode(self.choice(["utf-8", "utf-8", "latin-1"]), "replace")

        name = "M.EMPRECSV" if kind == "Empresas" else "M.SOCIOCSV"
        valid_zip = zipped(
            [
                (name, b"replaced"),
                ("d/", b""),
                (f"d/é{name}", make_csv_bytes()),
                (name, make_csv_bytes()),
            ]
        )
        if self.random() < 0.75:
            return self.choice(
                [
                    valid_zip,
                    zipped(
                        [
                            (name, make_csv_bytes()),
                            ("notes.txt", make_csv_bytes()),
                            ("0", b""),
                        ]
                    ),
                ]
            )
        uncompressed_zip = zipped(
            [(name, make_csv_bytes()), ("z", b"sound")], zipfile.ZIP_STORED
        )
        invalid_zips = [
            None,
            b"",
            b"<html>",
            valid_zip[:-9],
            zipped([]),
            zipped([("d/", b"")]),
        ]
        return self.choice(
            [*invalid_zips, uncompressed_zip.replace(b"sound", b"wrong")]
        )

    def downloads(self):
        targets = [
            (f"{site}{month}/{kind}{shard}.zip", kind)
            for site in SITES
            for month in ["2025-11", "2025-12"]
            for kind in ["Empresas", "Socios"]
            for shard in [1, 1, 2]
        ]
        return [
            (download_id, url, self.moment(), self.archive(kind))
            for download_id, (url, kind) in enumerate(targets)
        ]

    def pages(self):
        month_links = '<a href="2025-11/"><a href=./2025-12>'
        file_links = (
            '<a href="Empresas1.zip"><a href="Socios1.zip"><a href="./Socios1.zip">'
        )
        folders = [
            ("", month_links),
            ("2025-11/", file_links),
            ("2025-12/", file_links),
            ("2025-13/", file_links),
        ]
        rows = []
        for site in SITES * 4:
            for folder, base_html in folders:
                html = base_html + "\n".join(self.sample(ANCHORS, 8))
                response = self.each([200] * 6 + [404, None], [html] * 10 + ["", None])
                rows.append((len(rows), site + folder, self.moment(), *response))
        return rows

    def request(self, request_id):
        site, month, companies_zip, partners_zip = self.each(
            [*SITES * 3, "https://unknown.example/"],
            ["2025-11", "2025-12"] * 5 + [None, "2025-12 ", "2024-13"],
            ["Empresas1.zip", "Empresas2.zip"] * 5
            + [None, "empresas1.zip", "Socios1.zip"],
            ["Socios1.zip", "Socios2.zip"] * 5 + [None, "Socios3.zip"],
        )
        return request_id, site, month, companies_zip, partners_zip, self.moment()
