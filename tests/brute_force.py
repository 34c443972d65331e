"""Brute-force reference implementations of the library's CSV parsing and tree ensemble inference."""

import datetime as dt
import math
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from channelscope.functions.parsing import NULL_MARKERS
from tests.support import read_table_rows


def parse_csv(text):
    """Parse CSV text into records, one character at a time. Return None if a quoted field is unterminated."""
    records = []
    fields = []
    field = ""
    state = "line start"
    position = 0
    while position < len(text):
        char = text[position]
        pair = text[position : position + 2]
        if state == "quoted":
            if char != '"' or pair == '""':
                field += char
                position += pair == '""'
            else:
                state = "bare"
        elif char == '"' and state != "bare":
            state = "quoted"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif char == "\n" or pair == "\r\n":
            if state != "line start":
                records.append([*fields, field])
            fields, field, state = [], "", "line start"
        else:
            field, state = field + char, "bare"
        position += 1
    if state == "quoted":
        return None
    return records if state == "line start" else [*records, [*fields, field]]


@dataclass
class Upload:
    path: str
    dataset: str
    charset: str
    status: str
    header: list | None
    records: list

    def value(self, record, name):
        index = self.header.index(name) if name in self.header else len(record)
        return (
            None
            if index >= len(record) or record[index] in NULL_MARKERS
            else record[index]
        )


def parse_upload(row):
    try:
        charset, text = "UTF-8", row["file_bytes"].decode("utf-8-sig")
    except UnicodeDecodeError:
        charset, text = "ISO-8859-1", row["file_bytes"].decode("iso-8859-1")
    records = parse_csv(text)
    if records and all(len(record) <= len(records[0]) for record in records):
        return Upload(
            row["file_path"], row["dataset"], charset, "loaded", records[0], records[1:]
        )
    return Upload(
        row["file_path"],
        row["dataset"],
        charset,
        "empty" if records == [] else "malformed",
        None,
        [],
    )


def load_uploads(data_dir, dataset=None):
    return [
        parse_upload(row)
        for row in read_table_rows(data_dir, "landing_files")
        if dataset in (None, row["dataset"])
    ]


def load_exports(data_dir):
    contents_by_path = {}
    for block in sorted(
        read_table_rows(data_dir, "export_blocks"), key=lambda block: block["block_no"]
    ):
        contents_by_path[block["file_path"]] = (
            contents_by_path.get(block["file_path"], b"") + block["block_bytes"]
        )
    return [
        parse_upload({"file_path": path, "dataset": None, "file_bytes": content})
        for path, content in contents_by_path.items()
    ]


def to_number(text):
    if text is None or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def to_integer(text):
    if to_number(text) is None or set(text) & set(".eE"):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def to_money(text):
    if to_number(text) is None or abs(float(text)) > 1e17:
        return None
    amount = Decimal(text.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return amount if abs(amount) < 10**16 else None


def to_date(text):
    try:
        parsed_date = dt.date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


PARSERS = {
    "string": lambda text: text,
    "bigint": to_integer,
    "double": to_number,
    "decimal(18,2)": to_money,
    "date": to_date,
}


def get_latest_model_version(data_dir, model_name="channel_picker"):
    versions = [
        row
        for row in read_table_rows(data_dir, "model_versions")
        if row["model_name"] == model_name
    ]
    return max(versions, key=lambda row: (row["created_at"], row["version_no"]))


def serving_version(data_dir, model_name="channel_picker"):
    registry = read_table_rows(data_dir, "model_versions")
    versions = {
        row["version_no"]: row for row in registry if row["model_name"] == model_name
    }
    deployments = sorted(
        read_table_rows(data_dir, "deployments"),
        key=lambda row: (row["deployed_at"], row["deployment_id"]),
    )
    valid_deployments = [
        row
        for row in deployments
        if row["model_name"] == model_name and row["version_no"] in versions
    ]
    return versions[valid_deployments[-1]["version_no"]]


def margins(trees, features):
    class_margins = {}
    for tree in trees:
        node = tree["nodes"][0]
        while node["feature"] is not None:
            value = features[node["feature"]]
            if value is None or math.isnan(value):
                node = tree["nodes"][node["if_missing"]]
            else:
                node = tree["nodes"][
                    node["if_below" if value < node["threshold"] else "if_not_below"]
                ]
        class_margins[tree["class_label"]] = (
            class_margins.get(tree["class_label"], 0.0) + node["node_value"]
        )
    return class_margins


def predict(trees, features):
    class_margins = margins(trees, features)
    return max(sorted(class_margins), key=class_margins.get)


def predict_file(upload, version):
    """Return a scoring file's outcome and its predicted labels, which are None if it cannot be scored."""
    if upload.status != "loaded":
        return upload.status, None
    if set(version["signature"]) - set(upload.header):
        return "signature_mismatch", None
    rows = [
        {name: to_number(upload.value(record, name)) for name in version["signature"]}
        for record in upload.records
    ]
    return "scored", [predict(version["trees"], row) for row in rows]
