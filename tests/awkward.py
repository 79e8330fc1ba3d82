"""Small edge-case tables: ties, nulls, duplicates, skewed keys, unusual names and malformed XML.

All data is synthetic, including the deliberately corrupted XML and archives.
"""

import gzip
import hashlib
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import make_xml_document

_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_NUMBER = pa.int64()
_REVISION = {
    "pmid": _NUMBER,
    "doi": _TEXT,
    "date_revised": pa.date32(),
    "year": _TEXT,
    "journal_issn": _TEXT,
    "journal_title": _TEXT,
    "title": _TEXT,
    "abstract": _TEXT,
    "grants": pa.list_(_TEXT),
    "mesh": pa.list_(_TEXT),
    "chemical": pa.list_(_TEXT),
    "source_file": _TEXT,
    "record_no": _NUMBER,
}
SCHEMAS = {
    "landing_files": {"file_name": _TEXT, "modified_at": _TIME, "content": pa.binary()},
    "staged_files": {"file_name": _TEXT, "size_bytes": _NUMBER, "modified_at": _TIME},
    "xml_records": {
        "record_id": _NUMBER,
        "source_file": _TEXT,
        "sent_at": _TIME,
        "xml": _TEXT,
    },
    "citations": _REVISION,
    "citation_updates": {**_REVISION, "sent_at": _TIME},
    "legacy_citations": {
        "pmid": _NUMBER,
        **{name: _TEXT for name in list(_REVISION)[1:-1]},
    },
}

_PMIDS = [*range(0, 60), 2**40, 2**63 - 1]
_DOIS = [
    None,
    "",
    " ",
    "n/a",
    "10.1234/É",
    "10.1234/é",
    "10.12/short",
    "10.1234/a b",
    "10.1234/x\n",
    *[f"10.{9000 + n % 3}/{case}{n}" for n in range(25) for case in "aA"],
]
_STEMS = [
    "s1",
    "s02",
    "s7",
    "t9",
    "007",
    "",
    "a b=c%",
    "é",
    "\U0001d6fc",
    "Ａ",
    "x" + "1" * 19,
]
_DATES = [
    None,
    date.min,
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2023, 12, 3),
    date.max,
]
_YEARS = [
    None,
    "",
    "0000",
    "1799",
    "1800",
    "2018",
    "2019",
    "2020",
    "2101",
    "19",
    "2019\n",
    "all",
]
_ISSNS = [None, "", "0378-5955", "0378-5954", "2434-561X", "2434-561x", "12345678"]
_TITLES = [
    None,
    "",
    " \u00a0\u2003",
    "Erratum",
    "One two three four",
    "ONE, two; three-four.",
    "Été 2 β cells",
    "été_2 β cells",
]
_XML_TEXTS = [
    "",
    " ",
    "Plain",
    " \u00a0padded\u2003\n",
    "a &amp; b &lt;i&gt; &#x3b2;",
    "<![CDATA[x <i> & y]]>",
    "Role of <i>x</i> in gut",
    "x <i>a</i> <i>b</i>\n<sub>c</sub> y",
    "a<i>b</i>&#32;<u/>c",
    "<b>Bold</b><b/><b> two </b>",
    "<b><i>A</i> <i>B</i></b>",
    "<b/><sup>13</sup><i>C</i>",
    "<u>last</u><sub>2</sub>",
    "<i> </i>",
    "one<!-- note --> <?pi x?>two",
    "a\r\nb",
    'Let <m:math xmlns:m="urn:x"><m:mi>x</m:mi> </m:math> hold',
    "<i>deep<b>er</b> still</i>",
]


def _random_list(rng, items, max_size=4):
    return [rng.choice(items) for _ in range(rng.randrange(max_size + 1))]


def _random_revisions(rng, n, stems):
    def random_array(values):
        return rng.choice(
            [None, _random_list(rng, [None, "", *values]), _random_list(rng, values, 6)]
        )

    rows = {}
    for _ in range(n):
        row = {
            "pmid": 7 if rng.random() < 0.3 else rng.choice([-3, *_PMIDS]),
            "doi": "10.9000/hot" if rng.random() < 0.1 else rng.choice(_DOIS),
            "date_revised": rng.choice(_DATES),
            "year": rng.choice(_YEARS),
            "journal_issn": rng.choice(_ISSNS),
            "journal_title": rng.choice([None, "", "Acta", "acta", "None"]),
            "title": rng.choice(_TITLES),
            "abstract": rng.choice(
                [None, "", "\t", "Text.", "Other text.", "\U0001d6fc" * 9]
            ),
            "grants": random_array(["G-1", "g 1", "G1", "- ", "H|2"]),
            "mesh": random_array(["D1", "D2", "d2", "D3", "D4", " "]),
            "chemical": random_array(["C1", "c1", "C2"]),
            "source_file": rng.choice(stems),
            "record_no": rng.choice([-1, 0, 1, 2, 3, 9, 2**40]),
        }
        rows[row["pmid"], row["source_file"], row["record_no"]] = row
    return list(rows.values())


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _make_doi_chain(first_pmid, length):
    """Build revisions with increasing dates where each article reuses the previous one's DOI."""
    return [
        {
            "pmid": first_pmid + (n + 1) // 2,
            "doi": f"10.9000/chain{n // 2}",
            "date_revised": date(2010, 1, 1) + timedelta(n),
            "source_file": "s1",
            "record_no": n,
            "mesh": [f"L{item}" for item in range(70 if n < 6 else 0)],
        }
        for n in range(length)
    ]


def _make_legacy_row(rng, row):
    list_literals = [
        "[]",
        "[None]",
        "['']",
        "['D1', 'D2', 'D1']",
        """["it's, a", None, 'b\\\\', 'c\\'"d']""",
    ]
    dates = [
        "0000-00-00",
        "2021-3-9",
        "2021-11-20",
        "2021--",
        "2021-Mar-09",
        "2021-02-30",
        "2021",
        "0001-1-",
        "2021-0-1",
        "2021-001-1",
        " 2021-01-01",
        "2021-1-1-1",
        "1582-10-10",
    ]
    return {
        **{name: row.get(name) or "" for name in SCHEMAS["legacy_citations"]},
        **{name: rng.choice(list_literals) for name in ("grants", "mesh", "chemical")},
        "pmid": rng.choice([row["pmid"], 500]),
        "date_revised": rng.choice(dates),
    }


def random_record(rng):
    """Generate a well-formed record whose elements and attributes may be missing, empty or unusual."""
    separator = rng.choice(["", "\n  "])

    def tag(name, content, **attributes):
        chosen = {key: rng.choice(values) for key, values in attributes.items()}
        start_tag = name + "".join(
            f' {k}="{v}"' for k, v in chosen.items() if v is not None
        )
        inner = (
            separator.join(["", *content, ""]) if isinstance(content, list) else content
        )
        return rng.choices(
            [f"<{start_tag}>{inner}</{name}>", f"<{start_tag}/>", ""], [18, 1, 1]
        )[0]

    def leaf(name, texts, **attributes):
        noise = ["<!-- c -->", "<![CDATA[]]>", "<em>9</em>", "<I>9</I>", *[""] * 12]
        content = rng.choice(noise) + rng.choice(texts) + rng.choice(noise)
        ignored_values = [*[None] * 9, "Geographic"]
        case_variant = tag(name.swapcase(), "8") if rng.random() < 0.05 else ""
        return (
            tag(name, content, value=ignored_values, type=ignored_values, **attributes)
            + case_variant
        )

    def repeat(factory):
        return [factory() for _ in range(rng.randrange(4))]

    dois = [" ", " 10.1234/É\u00a0", "10.9000/a&amp;b", *_DOIS[-16:]]

    def make_id_list():
        types = ["doi", "doi", "DOI", "pii", None]
        return tag(
            "ArticleIdList", repeat(lambda: leaf("ArticleId", dois, IdType=types))
        )

    def make_heading():
        return tag(
            "MeshHeading",
            [
                leaf(
                    "DescriptorName",
                    ["Mice", "mice", " Mice ", "R &amp; D", " "],
                    UI=["D1", "d1", "D2", " ", "", None],
                    Type=["Geographic", "geographic", None, None],
                ),
                *repeat(lambda: leaf("QualifierName", ["q"], UI=["Q1"])),
            ],
        )

    issue_date = tag(
        "PubDate",
        [
            leaf("Year", ["2019", "19", "", "٢٠١٩"]),
            leaf("Month", ["Jun", "06"]),
            leaf("Season", ["Spring", "Fall 12345"]),
            leaf("MedlineDate", ["1998 Dec-1999 Jan", "-"]),
        ],
    )
    article = tag(
        "Article",
        [
            tag(
                "Journal",
                [
                    leaf("ISSN", ["1234-5678", " x "], IssnType=["Print", None]),
                    tag("JournalIssue", [issue_date]),
                    leaf("Title", _XML_TEXTS[:6]),
                ],
            ),
            leaf("ArticleTitle", _XML_TEXTS, book=["a>b", None]),
            *repeat(
                lambda: leaf(
                    "ELocationID",
                    dois,
                    EIdType=["doi", "Doi", "pii", None],
                    ValidYN=["Y", "N", "n", "", None],
                )
            ),
            tag(
                "Abstract",
                repeat(
                    lambda: leaf(
                        "AbstractText", _XML_TEXTS, Label=["AIM", " a ", "", None]
                    )
                ),
            ),
            tag(
                "GrantList",
                repeat(
                    lambda: tag("Grant", [leaf("GrantID", ["G-1", " G&amp;2 ", " "])])
                ),
            ),
        ],
    )
    pmids = [
        *map(str, _PMIDS),
        " 0042\u00a0",
        "0" * 30 + "5",
        str(2**63),
        "+5",
        "-5",
        "1.0",
        "٥",
    ]
    citation = tag(
        "MedlineCitation",
        [
            leaf("PMID", pmids, Version=["1", None]),
            tag(
                "DateRevised",
                [
                    leaf("Year", ["2021", " 2020 ", "0001", "0000", "21"]),
                    leaf("Month", ["02", "2", "11", "13", "Mar", " "]),
                    leaf("Day", ["29", "9", "01", "0", "001"]),
                ],
            ),
            article,
            tag(
                "OtherAbstract",
                [leaf("AbstractText", ["Other"]), leaf("PMID", ["999"])],
            ),
            tag(
                "ChemicalList",
                repeat(
                    lambda: tag(
                        "Chemical",
                        [
                            leaf(
                                "NameOfSubstance",
                                ["x"],
                                UI=["C1", "c2", "D3", " C4", "", None],
                            ),
                        ],
                    )
                ),
            ),
            tag("MeshHeadingList", repeat(make_heading)),
        ],
    )
    references = tag(
        "ReferenceList", repeat(lambda: tag("Reference", [make_id_list()]))
    )
    return f"<PubmedArticle>{citation}{tag('PubmedData', [make_id_list(), references])}</PubmedArticle>"


def _maybe_corrupt(rng, xml):
    """Inject malformed XML into the record with 15% probability."""
    faults = [
        "<Note>",
        "<Note>a & b</Note>",
        "<Note>&nbsp;</Note>",
        '<N a="1" a="2"/>',
        "\x01",
    ]
    fault = rng.choice(faults) if rng.random() < 0.15 else ""
    return xml.replace("</PubmedArticle>", f"{fault}</PubmedArticle>")


def _random_records(rng):
    valid = "<PubmedArticle><MedlineCitation><PMID>3</PMID></MedlineCitation></PubmedArticle>"
    texts = [_maybe_corrupt(rng, random_record(rng)) for _ in range(250)] + [
        None,
        "",
        " \u00a0\n",
        "text",
        valid[:-5],
        valid + valid,
        valid + "<x/>",
        valid + "x",
        "x" + valid,
        f"\n{valid} <!-- c -->",
        f"<Set>{valid}</Set>",
        "<PubmedArticle/>",
        valid,
        valid,
        '<?xml version="1.0"?>' + valid,
        valid.replace("PubmedArticle", "PubmedBookArticle"),
        "<?xml junk?>" + valid,
        valid + "</citemill-envelope><junk",
    ]
    return [
        {
            "record_id": n,
            "source_file": rng.choice(_STEMS),
            "sent_at": _random_timestamp(rng),
            "xml": text,
        }
        for n, text in enumerate(texts)
    ]


def _random_downloads(rng):
    def make_xml(n_records):
        siblings = [
            "<PubmedBookArticle><BookDocument><PMID>9</PMID></BookDocument></PubmedBookArticle>",
            f'<DeleteCitation><PMID Version="1"> {rng.choice(_PMIDS)} </PMID><PMID/>'
            f"<PMID>x</PMID>\n<PMID>0{rng.choice(_PMIDS)}</PMID></DeleteCitation>",
            "<DeleteCitation/>",
        ]
        elements = [_maybe_corrupt(rng, random_record(rng)) for _ in range(n_records)]
        elements += _random_list(rng, siblings, 3)
        rng.shuffle(elements)
        return make_xml_document(*elements)

    def compress(content):
        return gzip.compress(content, mtime=0)

    split_xml = make_xml(8)
    bad_checksum = bytearray(compress(make_xml(5)))
    bad_checksum[-6] ^= 1
    files = {
        "s1.xml.gz": compress(make_xml(60)),
        "s3.xml": make_xml(9),
        "s3.xml.gz": compress(make_xml(4)),
        "s004.xml.gz": compress(split_xml[:700]) + compress(split_xml[700:]),
        "s5.xml.gz": compress(make_xml(9))[:-9],
        "s10.xml.gz": bytes(bad_checksum),
        "s11.xml.gz": b"",
        "s12.xml.gz": b"<html>503</html>",
        "t1.xml": b"",
        "t1.xml.gz": compress(make_xml(3)),
        "t2.xml.gz": compress(b""),
        "t3.xml": b"<html>404</html>",
        "t4.a.xml.gz": compress(make_xml(2)),
        "t4.b.xml": make_xml(2),
        "t5.xml.gz": compress(make_xml(0)),
        "t6.xml": make_xml(3)[:-400],
        "t7.xml.gz": compress(make_xml(2)) + b"junk",
        ".hidden.xml": make_xml(2),
        "_first.xml.gz": compress(make_xml(3)),
        "0012.xml": make_xml(2),
        "a b=c%20[1]{x}*.xml.gz": compress(make_xml(3)),
        "é+#?.xml": make_xml(3),
        "u1.XML": make_xml(1),
        "notes.txt.gz": compress(b"notes"),
        "s1.xml.gz.tmp": b"x",
        "orphan.xml.md5": b"0" * 32,
    }
    digest = hashlib.md5(files["s1.xml.gz"]).hexdigest()
    files["s1.xml.gz.md5"] = f"MD5(s1.xml.gz)= {digest.upper()}\n".encode()
    files["s3.xml.md5"] = f"{digest}  s3.xml\n".encode()
    files["s5.xml.gz.md5"] = b"not found"
    return [
        {"file_name": k, "modified_at": _random_timestamp(rng), "content": v}
        for k, v in files.items()
    ]


def _make_output_listing(downloads):
    mtimes = {row["file_name"]: row["modified_at"] for row in downloads}
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    entries = [
        ("s3.parquet", 9, mtimes["s3.xml"] - microsecond),
        ("s004.parquet", 0, mtimes["s004.xml.gz"]),
        ("s5.parquet.tmp", 9, _START),
        ("t2.x.parquet", 9, _START),
        ("_SUCCESS", 0, _START),
        ("t3.parquet", 9, mtimes["t3.xml"]),
        ("t4.parquet", 9, mtimes["t4.b.xml"] + day),
        ("t5.parquet", 9, mtimes["t5.xml.gz"] + day + microsecond),
        ("s7.parquet", 9, _START),
        ("t9.parquet", -1, _START),
        ("S1.parquet", 9, _START),
        (".s7.parquet.crc", 9, _START),
    ]
    return [dict(zip(SCHEMAS["staged_files"], entry)) for entry in entries]


def _random_timestamp(rng):
    return _START + timedelta(
        days=rng.randrange(4), microseconds=rng.choice([-1, 0, 10**10])
    )


def write_tables(folder, **rows):
    """Write every table as Parquet, empty unless rows are given, and return the directory path."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.get(name, []), pa.schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    citations = _random_revisions(rng, 260, _STEMS) + _make_doi_chain(1000, 40)
    updates = (
        _random_revisions(rng, 90, ["a", "u1"])
        + _make_doi_chain(2000, 5)
        + rng.sample(citations, 15)
    )
    downloads = _random_downloads(rng)
    return write_tables(
        folder,
        landing_files=downloads,
        staged_files=_make_output_listing(downloads),
        xml_records=_random_records(rng),
        citations=_add_duplicates(rng, citations),
        citation_updates=_add_duplicates(
            rng, [{**row, "sent_at": _random_timestamp(rng)} for row in updates]
        ),
        legacy_citations=_add_duplicates(
            rng, [_make_legacy_row(rng, row) for row in citations[:120]]
        ),
    )
