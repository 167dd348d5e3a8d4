"""Business codes that determine which rows are in scope and which count as closed."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Codes as they appear in the shop floor and portal data. Override them for other plants."""

    # Repair sites whose returns are checked, and the origin that identifies non-return records.
    sites: tuple[str, ...] = ("FBN", "FPT")
    excluded_origin: str = "NONRMA"
    # Operations during which parameters must be entered.
    diagnosis_operations: tuple[str, ...] = ("RMA08", "RMA09")
    # Step statuses that end a repair, in upper case. SCRAPED has one P in the shop floor data.
    closing_statuses: tuple[str, ...] = ("SALVAGE", "SHIPPED", "SCRAPED")
    # The portal's final repair status and its logistics milestones.
    repair_closed: str = "Repair Close"
    created: str = "Created"
    received: str = "Receipt"
    shipped: str = "Shipped"
