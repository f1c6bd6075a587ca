"""Sequential reference implementations of the order-dependent jobs, used to verify the Spark results."""

from collections import defaultdict
from dataclasses import dataclass, field

from tests.support import sha256


def deduplicate_and_sort(rows: list[dict], id_column: str) -> list[dict]:
    return [row for _, row in sorted({row[id_column]: row for row in rows}.items())]


@dataclass
class Batch:
    session_id: str
    number: int
    products: list[dict] = field(default_factory=list)
    rejected: int = 0
    fate: str = "open"
    closed_by: dict | None = None
    downloaded: bool = False

    def add(self, product: dict | None) -> str:
        if product is None:
            outcome = "invalid"
        elif any(existing["vendor"] != product["vendor"] for existing in self.products):
            outcome = "vendor_mismatch"
        elif any(existing["sku"] == product["sku"] for existing in self.products):
            outcome = "duplicate_sku"
        else:
            self.products.append(product)
            return "accepted"
        self.rejected += 1
        return outcome


def replay_sessions(
    events: list[dict], valid_forms: dict[int, dict]
) -> tuple[list[tuple], list[Batch]]:
    """Replay events in ID order and return one outcome row per event, plus all non-empty batches."""
    outcomes = []
    batches = defaultdict(list)
    pending_exports = {}
    for event in deduplicate_and_sort(events, "event_id"):
        session_id = event["session_id"]
        action = event["action_name"]
        if not batches[session_id] or batches[session_id][-1].closed_by:
            batches[session_id].append(Batch(session_id, len(batches[session_id]) + 1))
        batch = batches[session_id][-1]
        if action == "add":
            outcome = batch.add(valid_forms.get(event["submission_id"]))
        elif action == "generate":
            outcome = "exported" if batch.products else "empty_batch"
        elif action == "download":
            outcome = "downloaded" if pending_exports.get(session_id) else "no_export"
        else:
            outcome = "reset" if action == "reset" else "unknown_action"

        if outcome == "downloaded":
            pending_exports[session_id].downloaded = True
        if outcome in ("exported", "downloaded", "reset"):
            pending_exports[session_id] = batch if outcome == "exported" else None
            if batch.products:
                batch.fate, batch.closed_by = (
                    outcome.replace("downloaded", "lost_on_download"),
                    event,
                )
        outcomes.append(
            (
                event["event_id"],
                session_id,
                outcome,
                batch.number,
                0 if batch.closed_by else len(batch.products),
            )
        )
    return outcomes, [
        batch
        for session_batches in batches.values()
        for batch in session_batches
        if batch.products
    ]


def _sync_selection(
    selection: dict, lake: dict[str, bytes]
) -> tuple[str, int, int, int]:
    vendor = selection["vendor"] or ""
    files = [file or {} for file in selection["files"] or []]
    if not files or any(
        (file.get("size_bytes") or 0) > 2_126_008_811 for file in files
    ):
        return "rejected", 0, 0, 0
    if vendor in ("", "..") or set(vendor) & set("/\\"):
        return "rejected", 0, 0, 0

    prefix = f"bronze/raw/vendor={vendor}/assets/"
    reused = []
    uploaded = []
    for file in files:
        filename = file.get("filename") or ""
        matching_paths = [
            path
            for path in lake
            if path.startswith(prefix)
            and path.endswith(filename)
            and sha256(lake[path]) == file.get("file_hash")
        ]
        if filename and matching_paths:
            reused.append(min(matching_paths))
        elif (
            filename
            and not set(filename) & set("/\\")
            and file["file_bytes"] is not None
        ):
            uploaded.append(
                f"{prefix}{selection['received_at']:%Y%m%d_%H%M%S}_{filename}"
            )
            lake[uploaded[-1]] = file["file_bytes"]
        else:
            return "failed", len(reused), len(uploaded), 0
    stale = [
        path
        for path in lake
        if uploaded and path.startswith(prefix) and path not in reused + uploaded
    ]
    for path in stale:
        del lake[path]
    return "synced" if uploaded else "unchanged", len(reused), len(uploaded), len(stale)


def sync_assets(selections: list[dict], lake: dict[str, bytes]) -> list[tuple]:
    """Apply selections in ID order and return one outcome row per selection. Modifies `lake` in place."""
    return [
        (
            selection["selection_id"],
            *_sync_selection(selection, lake),
        )
        for selection in deduplicate_and_sort(selections, "selection_id")
    ]
