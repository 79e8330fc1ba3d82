"""Row-by-row Python reference implementations of the queries that cannot be expressed in SQL.

This module is independent of the library. Each query function takes a directory of tables and
returns the expected rows for the query of the same name.
"""

import functools
import gzip
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from datetime import date
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

FIELDS = (
    "pmid",
    "doi",
    "date_revised",
    "year",
    "journal_issn",
    "journal_title",
    "title",
    "abstract",
    "grants",
    "mesh",
    "chemical",
)
_ARTICLE = "MedlineCitation/Article"
_DESCRIPTORS = "MedlineCitation/MeshHeadingList/MeshHeading/DescriptorName"


@functools.cache
def read(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _children(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _find(node, path):
    nodes = [node]
    for name in path.split("/"):
        nodes = [
            child
            for parent in nodes
            for child in _children(parent)
            if child.tagName == name
        ]
    return nodes


def _is_text(node):
    return node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)


def _direct_text(node):
    return "".join(child.data for child in node.childNodes if _is_text(child)).strip()


def _all_text(node):
    return node.data if _is_text(node) else "".join(map(_all_text, node.childNodes))


def _first_text(node, path):
    return next(map(_direct_text, _find(node, path)), "")


def _parse_bigint(text):
    return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**63 else None


def _extract_dois(root, path):
    return [
        _direct_text(n).lower()
        for n in _find(root, path)
        if n.getAttribute("IdType").lower() == "doi"
    ]


def _extract_cited_dois(root):
    return set(
        _extract_dois(
            root, "PubmedData/ReferenceList/Reference/ArticleIdList/ArticleId"
        )
    ) - {""}


def _extract_revision_date(root):
    parts = ("Year", "Month", "Day")
    year, month, day = (
        _first_text(root, f"MedlineCitation/DateRevised/{part}") for part in parts
    )
    if not re.fullmatch("[0-9]{4}/[0-9]{0,2}/[0-9]{0,2}", f"{year}/{month}/{day}"):
        return None
    try:
        return date(int(year), int(month or 1), int(day or 1))
    except ValueError:
        return None


def _extract_title(root):
    def get_text(node):
        return _direct_text(node) or " ".join(
            filter(None, map(_direct_text, _find(node, "i")))
        )

    path = f"{_ARTICLE}/ArticleTitle"
    tags = ("b", "sup", "i", "sub", "u")
    fallbacks = (
        " ".join(filter(None, map(get_text, _find(root, f"{path}/{t}")))) for t in tags
    )
    return _first_text(root, path) or next(filter(None, fallbacks), "")


def _is_geographic(descriptor):
    return descriptor.getAttribute("Type") == "Geographic"


def judge(xml):
    """Parse a record into (reason, None) if rejected, else (None, fields including ``root``)."""
    if not (xml or "").strip():
        return "empty", None
    try:
        root = expatbuilder.parseString(xml, namespaces=False).documentElement
    except ExpatError:
        return "malformed_xml", None
    if root.tagName != "PubmedArticle":
        return "malformed_xml", None
    pmid = _parse_bigint(_first_text(root, "MedlineCitation/PMID"))
    if pmid is None:
        return "bad_pmid", None

    parts = ("Year", "Month", "Day", "Season", "MedlineDate")
    pub_date = " ".join(
        _first_text(root, f"{_ARTICLE}/Journal/JournalIssue/PubDate/{p}") for p in parts
    )
    substances = _find(root, "MedlineCitation/ChemicalList/Chemical/NameOfSubstance")
    id_lists = {
        "grants": map(_direct_text, _find(root, f"{_ARTICLE}/GrantList/Grant/GrantID")),
        "mesh": (
            n.getAttribute("UI")
            for n in _find(root, _DESCRIPTORS)
            if not _is_geographic(n)
        ),
        "chemical": (
            ui
            for n in substances
            if (ui := n.getAttribute("UI")).startswith(("C", "c"))
        ),
    }
    return None, {
        "root": root,
        "pmid": pmid,
        "doi": [*_extract_dois(root, "PubmedData/ArticleIdList/ArticleId"), ""][0],
        "date_revised": _extract_revision_date(root),
        "year": [*re.findall("[0-9]{4}", pub_date), ""][0],
        "journal_issn": _first_text(root, f"{_ARTICLE}/Journal/ISSN"),
        "journal_title": _first_text(root, f"{_ARTICLE}/Journal/Title"),
        "title": _extract_title(root),
        "abstract": "".join(
            map(_direct_text, _find(root, f"{_ARTICLE}/Abstract/AbstractText"))
        ),
        **{name: "|".join(filter(None, items)) for name, items in id_lists.items()},
    }


@functools.cache
def _read_valid_records(tables):
    parsed = ((row, judge(row["xml"])[1]) for row in read(tables, "xml_records"))
    return [{**row, **fields} for row, fields in parsed if fields]


def _select(rows, *names):
    return [tuple(row[name] for name in names) for row in rows]


def _make_extractor(*names):
    return lambda tables: _select(_read_valid_records(tables), "record_id", *names)


extract_identifiers = _make_extractor("pmid", "doi")
extract_dates = _make_extractor("date_revised", "year")
extract_journal = _make_extractor("journal_issn", "journal_title")
extract_title = _make_extractor("title")
extract_abstract = _make_extractor("abstract")
extract_id_lists = _make_extractor("grants", "mesh", "chemical")
flatten_citations = _make_extractor(*FIELDS)
stream_flatten_records = _make_extractor(*FIELDS, "source_file")


def quarantine_records(tables):
    validated = ((row, judge(row["xml"])[0]) for row in read(tables, "xml_records"))
    return [
        (row["record_id"], row["source_file"], reason, row["xml"])
        for row, reason in validated
        if reason
    ]


def xml_path_profile(tables):
    record_ids = defaultdict(set)
    element_counts = Counter()
    max_repeats = Counter()
    mixed_counts = Counter()

    def visit(record_id, node, parent_path, siblings):
        path = parent_path + node.tagName
        record_ids[path].add(record_id)
        element_counts[path] += 1
        max_repeats[path] = max(
            max_repeats[path], sum(s.tagName == node.tagName for s in siblings)
        )
        mixed_counts[path] += bool(_children(node) and _direct_text(node))
        for child in _children(node):
            visit(record_id, child, path + "/", _children(node))

    for row in _read_valid_records(tables):
        visit(row["record_id"], row["root"], "", [row["root"]])
    return [
        (p, len(record_ids[p]), element_counts[p], max_repeats[p], mixed_counts[p])
        for p in record_ids
    ]


def abstract_sections(tables):
    return [
        (
            row["record_id"],
            section_no,
            row["pmid"],
            node.getAttribute("Label") if node.hasAttribute("Label") else None,
            _all_text(node).strip(),
            any(_all_text(child).strip() for child in _children(node)),
        )
        for row in _read_valid_records(tables)
        for section_no, node in enumerate(
            _find(row["root"], f"{_ARTICLE}/Abstract/AbstractText"), 1
        )
    ]


def recover_missing_dois(tables):
    pmids_by_doi = defaultdict(set)
    for row in read(tables, "citations"):
        pmids_by_doi[_normalize_doi(row)].add(row["pmid"])
    for row in _read_valid_records(tables):
        dois = [
            _direct_text(node).lower()
            for node in _find(row["root"], f"{_ARTICLE}/ELocationID")
            if node.getAttribute("EIdType").lower() == "doi"
            and node.getAttribute("ValidYN") != "N"
            and _direct_text(node)
        ]
        if dois and not row["doi"]:
            yield row["record_id"], row["pmid"], dois[0], len(
                pmids_by_doi[dois[0]] - {row["pmid"]}
            )


def missing_heading_reasons(tables):
    def get_reason(root):
        if not _find(root, "MedlineCitation/MeshHeadingList"):
            return "no_list"
        if not _find(root, _DESCRIPTORS):
            return "empty_list"
        return (
            "only_geographic"
            if all(map(_is_geographic, _find(root, _DESCRIPTORS)))
            else "no_id"
        )

    unindexed = [row for row in _read_valid_records(tables) if not row["mesh"]]
    counts = Counter((row["year"], get_reason(row["root"])) for row in unindexed)
    return [(*key, n) for key, n in counts.items()]


def heading_vocabulary(tables):
    by_heading = defaultdict(list)
    for row in _read_valid_records(tables):
        for node in _find(row["root"], _DESCRIPTORS):
            by_heading[node.getAttribute("UI")].append(
                (_direct_text(node), row["pmid"], _is_geographic(node))
            )
    by_heading.pop("", None)
    for heading, occurrences in by_heading.items():
        names, pmids, geographic_flags = zip(*occurrences)
        counts = Counter(filter(None, names))
        name = min(counts, key=lambda name: (-counts[name], name), default=None)
        yield heading, name, len(counts), len(set(pmids)), any(geographic_flags)


def resolve_cited_dois(tables):
    published_by_doi = {
        doi: (pmid, *flags) for pmid, doi, *flags in publish(read(tables, "citations"))
    }
    pairs = {
        (row["pmid"], doi)
        for row in _read_valid_records(tables)
        for doi in _extract_cited_dois(row["root"])
    }
    citation_counts = Counter(doi for _, doi in pairs)
    return [
        (doi, n, *published_by_doi.get(doi, [None] * 5))
        for doi, n in citation_counts.items()
    ]


def citation_edges(tables):
    rows = [row for row in _read_valid_records(tables) if row["doi"]]
    return {
        (row["doi"], doi)
        for row in rows
        for doi in _extract_cited_dois(row["root"]) - {row["doi"]}
    }


def page_rank(edges):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / max(len(nodes), 1))
    for _ in range(200 if nodes else 0):
        dangling_share = sum(
            scores[node] for node in nodes if not out_degree[node]
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def _normalize_doi(row):
    return (row["doi"] or "").lower()


def _revision_ordinal(row):
    return row["date_revised"].toordinal() if row["date_revised"] else 0


def publish(rows):
    records = sorted(
        (
            _revision_ordinal(row),
            row["source_file"],
            row["pmid"],
            _normalize_doi(row),
            *(int(bool(row[name])) for name in ("abstract", "title", "mesh", "year")),
        )
        for row in rows
    )
    latest_by_doi = {record[3]: record for record in records}
    latest_by_pmid = {record[2]: record for record in sorted(latest_by_doi.values())}
    return [record[2:] for record in latest_by_pmid.values() if record[3]]


def get_revision_histories(tables):
    """Return each article's deduplicated revisions, oldest first."""
    distinct = {
        (row["pmid"], _revision_ordinal(row), row["source_file"], row["record_no"]): row
        for row in read(tables, "citations")
    }
    histories = defaultdict(list)
    for key in sorted(distinct):
        histories[key[0]].append(distinct[key])
    return histories


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        small, large = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return components


def identity_clusters(tables):
    rows = read(tables, "citations")
    components = find_connected_components(
        (row["pmid"], _normalize_doi(row) or row["pmid"]) for row in rows
    )
    for pmid in {row["pmid"] for row in rows}:
        pmids = [node for node in components[pmid] if isinstance(node, int)]
        yield pmid, min(pmids), len(pmids), len(components[pmid]) - len(pmids)


def match_pmid_doi(tables):
    rows = [row for row in read(tables, "citations") if row["doi"]]
    matched_ids = set()
    for row in sorted(
        rows,
        key=lambda r: (
            _revision_ordinal(r),
            r["source_file"],
            r["pmid"],
            _normalize_doi(r),
        ),
    )[::-1]:
        if not matched_ids & {row["pmid"], _normalize_doi(row)}:
            matched_ids |= {row["pmid"], _normalize_doi(row)}
            yield row["pmid"], _normalize_doi(row), row["date_revised"], row[
                "source_file"
            ]


def _stem(row):
    return row["file_name"].split(".")[0]


def _decompress(row):
    """Return a file's uncompressed XML bytes, or None if the file is empty or corrupt."""
    if not row["content"]:
        return None
    try:
        decompress = gzip.decompress if row["file_name"].endswith(".gz") else bytes
        return decompress(row["content"])
    except (OSError, EOFError, zlib.error):
        return None


@functools.cache
def _parse_sources(tables):
    files = sorted(
        read(tables, "landing_files"), key=lambda row: row["file_name"], reverse=True
    )
    file_by_stem = {
        _stem(row): row
        for row in files
        if row["file_name"].endswith((".xml", ".xml.gz"))
    }
    sources = {}
    for stem, row in file_by_stem.items():
        content = _decompress(row)
        text = (content or b"").decode()
        records = re.findall(r"(?s)<PubmedArticle[\s>].*?</PubmedArticle\s*>", text)
        parsed = list(map(judge, records))
        deletion_blocks = re.findall("(?s)<DeleteCitation>.*?</DeleteCitation>", text)
        sources[stem] = {
            "modified_at": row["modified_at"],
            "broken": content is None,
            "rows": [
                {**fields, "source_file": stem, "record_no": record_no}
                for record_no, (_, fields) in enumerate(parsed, 1)
                if fields
            ],
            "reasons": Counter(reason for reason, _ in parsed if reason),
            "rejects": [
                (n + 1, reason, records[n])
                for n, (reason, _) in enumerate(parsed)
                if reason
            ],
            "n_books": text.count("<PubmedBookArticle>"),
            "deletions": [
                _direct_text(node)
                for xml in deletion_blocks
                for node in _find(expatbuilder.parseString(xml).documentElement, "PMID")
            ],
        }
    return sources


def _get_staged_rows(tables, without=()):
    sources = _parse_sources(tables)
    return [
        row for stem in sources if stem not in without for row in sources[stem]["rows"]
    ]


def _get_processed_stems(tables):
    return set(map(_stem, read(tables, "staged_files")))


def ingest_archives(tables):
    return _select(_get_staged_rows(tables), *FIELDS, "source_file")


def ingest_rejects(tables):
    return [
        (stem, *reject)
        for stem, s in _parse_sources(tables).items()
        for reject in s["rejects"]
    ]


def archives_to_completeness(tables):
    return publish(_get_staged_rows(tables))


def republish_after_delivery(tables):
    return publish(
        read(tables, "citations")
        + _get_staged_rows(tables, without=_get_processed_stems(tables))
    )


def apply_deletions(tables):
    deleted_pmids = {
        _parse_bigint(text)
        for s in _parse_sources(tables).values()
        for text in s["deletions"]
    }
    return publish(
        row for row in read(tables, "citations") if row["pmid"] not in deleted_pmids
    )


def replay_deliveries(tables):
    def recency_key(row):
        return _revision_ordinal(row), row["source_file"], row["record_no"]

    rows_by_pmid = defaultdict(list)
    for row in read(tables, "citations"):
        id_lists = {
            n: "|".join(x for x in row[n] or () if x is not None) for n in FIELDS[-3:]
        }
        rows_by_pmid[row["pmid"]].append({**row, **id_lists})
    for _, source in sorted(_parse_sources(tables).items()):
        for row in source["rows"]:
            rows_by_pmid[row["pmid"]].append(row)
        for text in source["deletions"]:
            rows_by_pmid.pop(_parse_bigint(text), None)
    return _select(
        (max(rows[::-1], key=recency_key) for rows in rows_by_pmid.values()),
        *FIELDS,
        "source_file",
    )


def ingest_to_database(tables):
    for row in _get_staged_rows(tables):
        grants, chemical, mesh = (
            row[n].replace("|", " ") for n in ("grants", "chemical", "mesh")
        )
        year = int(row["year"] or 0)
        yield (
            row["pmid"],
            row["journal_issn"],
            grants,
            chemical,
            year,
            year,
            mesh,
            row["doi"],
            row["abstract"],
            row["title"],
        )


def ingest_resume(tables):
    for stem, source in _parse_sources(tables).items():
        pmids = [row["pmid"] for row in source["rows"]]
        if stem in _get_processed_stems(tables) or source["broken"]:
            yield stem, (
                "skipped" if stem in _get_processed_stems(tables) else "broken"
            ), None, None, None, None
        else:
            pmid_range = min(pmids, default=None), max(pmids, default=None)
            yield stem, "converted", len(pmids), source["reasons"].total(), *pmid_range


def restage_stale_sources(tables):
    outputs = {row["file_name"]: row for row in read(tables, "staged_files")}
    for stem in _parse_sources(tables).keys() & _get_processed_stems(tables):
        source, output = _parse_sources(tables)[stem], outputs.get(stem + ".parquet")
        pmids = [row["pmid"] for row in source["rows"]]
        counts = (None, None) if source["broken"] else (len(pmids), len(set(pmids)))
        if output is None:
            yield stem, "unfinished", *counts
        elif output["size_bytes"] <= 0:
            yield stem, "empty", *counts
        elif output["modified_at"] < source["modified_at"]:
            yield stem, "outdated", *counts


def source_record_census(tables):
    for stem, s in _parse_sources(tables).items():
        counts = (
            len(s["rows"]),
            s["reasons"]["malformed_xml"],
            s["reasons"]["bad_pmid"],
            s["n_books"],
            len(s["deletions"]),
        )
        yield stem, s["broken"], *([None] * 5 if s["broken"] else counts)


def stream_ingest_archives(tables):
    for stem, source in _parse_sources(tables).items():
        if rows := source["rows"]:
            yield (
                stem,
                len(rows),
                len({row["pmid"] for row in rows}),
                sum(bool(row["doi"]) for row in rows),
                max(rows, key=_revision_ordinal)["date_revised"],
            )


def unpack_archives(tables):
    for row in read(tables, "landing_files"):
        name = row["file_name"]
        size = len(row["content"])
        xml = _decompress(row)
        if name.endswith(".gz") and xml is None:
            yield name, size, "broken", None, None, None
        elif name.endswith(".gz"):
            yield name, size, "unpacked", name[:-3], len(xml), hashlib.sha256(
                xml
            ).hexdigest()
