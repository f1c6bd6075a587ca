"""Input table schemas. Each table is stored in the source folder as `<name>.parquet`, either a file or a directory."""

from collections.abc import Iterable

from partsdock.model import (
    FORM_LISTS,
    FORM_SCALARS,
    ITEM_VALUE_COLUMNS,
    PRICE_VALUE_COLUMNS,
)


def _build_ddl(columns: Iterable[str], data_type: str = "string") -> str:
    return ", ".join(f"{column} {data_type}" for column in columns)


_SUBMITTED = "submission_id bigint, batch_id bigint, submitted_at timestamp"
_STORED = "submission_id bigint, batch_id bigint, stored_at timestamp, vendor string, sku string"
_RECEIVED = "received_at timestamp, vendor string"

PRODUCT_FORMS = f"{_SUBMITTED}, {_build_ddl(FORM_SCALARS)}, {_build_ddl(FORM_LISTS, 'array<string>')}"
FORM_FIELDS = f"{_SUBMITTED}, pos int, field_name string, field_value string"
SESSION_EVENTS = "event_id bigint, session_id string, event_at timestamp, action_name string, submission_id bigint"

STORED_ITEMS = f"{_STORED}, {_build_ddl(ITEM_VALUE_COLUMNS)}"
STORED_PRICES = (
    f"{_STORED}, pos int, {_build_ddl(PRICE_VALUE_COLUMNS)}, net_price string"
)
STORED_DETAILS = f"{_STORED}, sheet string, pos int, cells array<string>"

FEED_UPLOADS = (
    f"upload_id bigint, {_RECEIVED}, submission_type string, vendor_type string, selection_id bigint, "
    "files array<struct<file_role string, filename string, file_bytes binary>>"
)
ASSET_SELECTIONS = (
    f"selection_id bigint, {_RECEIVED}, "
    "files array<struct<filename string, size_bytes bigint, file_hash string, file_bytes binary>>"
)
CLEANUP_REQUESTS = f"request_id bigint, {_RECEIVED}, keep_blob_paths array<string>"
LAKE_OBJECTS = LANDED_FILES = MEDIA_ARCHIVES = (
    "object_path string, modified_at timestamp, file_bytes binary"
)

VENDOR_REGISTRY = "vendor string, feed_type string"
CODE_LISTS = "list_name string, code string, code_label string"
