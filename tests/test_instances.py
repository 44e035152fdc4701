"""Tests for parsing individual archives. All documents and corruption cases are synthetic."""

import io
import tracemalloc
import zipfile

import pytest

from quarterline.operators.instances import read_archive
from tests.tables import build_zip

INSTANCE = """<x:xbrl xmlns:x="urn:x" xmlns:a="urn:a" xmlns:b="urn:b" contextRef="Root">
  <a:Assets contextRef="C1"> 10 </a:Assets>
  <a:Nil contextRef="C1"/>
  <b:Assets contextRef="C1">2<!-- checked -->0</b:Assets>
  <a:NoContext contextRef="">9</a:NoContext>
  <a:Prefixed a:contextRef="C1">9</a:Prefixed>
  <a:Note contextRef="C2">&lt;<![CDATA[&]]><a:Inner contextRef="C2">mid</a:Inner>post</a:Note>
</x:xbrl>"""
VALID_ARCHIVE = build_zip(("instance.xbrl", INSTANCE))


def parse_archive(content, root_only=False):
    return read_archive(content, frozenset({"status", "elements"}), root_only)


def test_facts_are_parsed_in_document_order_without_child_text():
    assert parse_archive(VALID_ARCHIVE)["elements"] == [
        ("Assets", "C1", " 10 "),
        ("Nil", "C1", None),
        ("Assets", "C1", "20"),
        ("Note", "C2", "<&"),
        ("Inner", "C2", "mid"),
    ]


@pytest.mark.parametrize(
    ("encoding", "value"),
    [
        ("UTF-8", "\U0001f4c8"),
        ("UTF-16", "\u20ac"),
        ("ISO-8859-1", "\u00e9"),
        ("GBK", "\u5143"),
    ],
)
def test_parser_uses_declared_encoding(encoding, value):
    xml = f'<?xml version="1.0" encoding="{encoding}"?><r><A contextRef="C">{value}</A></r>'
    archive = build_zip(("instance.xbrl", xml.encode(encoding)))
    assert parse_archive(archive)["elements"] == [("A", "C", value)]


def test_first_matching_member_is_used_as_instance():
    names = [
        "old_instance.xbrl",
        "instance.xbrl/",
        "sub/Instance.XBRL",
        "INSTANCE.xbrl",
    ]
    archive = build_zip(*((name, "<r/>") for name in names))
    assert parse_archive(archive)["member_name"] == "sub/Instance.XBRL"
    assert parse_archive(archive, root_only=True)["member_name"] == "INSTANCE.xbrl"


@pytest.mark.parametrize(
    ("content", "status"),
    [
        pytest.param(None, "bad_zip", id="unreadable"),
        pytest.param(VALID_ARCHIVE[:-30], "bad_zip", id="cut off"),
        pytest.param(
            VALID_ARCHIVE.replace(b"mid", b"MID"), "bad_zip", id="wrong checksum"
        ),
        pytest.param(
            build_zip(("other.xbrl", "<r/>")), "member_missing", id="no instance"
        ),
        pytest.param(build_zip(("instance.xbrl", "")), "bad_xml", id="empty"),
        pytest.param(
            build_zip(("instance.xbrl", "<x:r/>")), "bad_xml", id="undeclared prefix"
        ),
    ],
)
def test_invalid_archive_returns_error_status_without_raising(content, status):
    result = parse_archive(content)
    assert result["status"] == status and result["error"]


def test_parser_rejects_xml_external_entities(tmp_path):
    external_file = tmp_path / "other.txt"
    external_file.write_text("not for the store")
    xml = f'<!DOCTYPE r [<!ENTITY e SYSTEM "{external_file.as_uri()}">]><r><A contextRef="C">&e;</A></r>'
    assert parse_archive(build_zip(("instance.xbrl", xml)))["status"] == "bad_xml"


def test_highly_compressed_instance_is_parsed_with_bounded_memory():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "instance.xbrl", f'<r>{" " * 2**26}<A contextRef="C">1</A></r>'
        )
    tracemalloc.start()
    result = parse_archive(buffer.getvalue())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        result["elements"] == [("A", "C", "1")]
        and peak_bytes < 2**24 < result["file_size"]
    )
