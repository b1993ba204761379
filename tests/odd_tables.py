"""Generate small random tables with frequent key collisions and edge-case values.

All names, addresses and malformed values are synthetic. IDs are drawn from narrow ranges, so that
parallel relationships, self-loops, cycles, duplicate requests and dangling foreign keys are common.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from kithgate.sources.schemas import (
    ENDPOINT_AND_TYPE_COLUMNS,
    PERMISSION_FLAGS,
    RELATIONSHIP_FIELDS,
    RIGHTS,
)

DATES = (
    None,
    None,
    None,
    date(2020, 1, 1),
    date(2024, 6, 15),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 7, 2),
)
CONTACT_TYPES = (
    "Individual",
    "Individual",
    "Individual",
    "Organization",
    "individual",
    None,
)
SUBTYPES = (None, [], ["Staff"], ["Staff", "Staff"], ["Student", None], ["", "Staff"])
NAMES = (
    None,
    "",
    "  ",
    " arn",
    "Arn",
    "arn",
    "Éra",
    "Ärn, R.",
    "50%_off",
    "Рита",
    "𝒳ar",
    "a\nr",
    "Zed",
)
TEXTS = (
    None,
    "",
    "null",
    " padded ",
    'say "hi", ok',
    "two\nlines\r\n",
    "back\\slash\\n",
    "\\N",
    "日本",
)
CUSTOM_FIELD_VALUES = (
    None,
    None,
    None,
    {},
    {"1": "0", "2": None},
    {"1": "x"},
    {"2": "", "1": "x"},
    {"1": "X"},
)
GROUP_STATUSES = (
    "Added",
    "Added",
    "Added",
    "Removed",
    "Pending",
    "Deleted",
    "added",
    None,
)
MEMBERSHIP_STATUSES = (
    "New",
    "Current",
    "Current",
    "Grace",
    "Pending",
    "Expired",
    "current",
    None,
)
ACTIONS = (
    *("view", "edit") * 5,
    *("list", "search", "relate") * 2,
    *(
        "search_add",
        "group_add",
        "group_remove",
        "group_save",
        "group_sync",
        "keep_apart",
    ),
)

RELATIONSHIP_TYPES = [
    {
        "id": 1,
        "name_a_b": "Knows",
        "name_b_a": "Knows",
        "label_a_b": "Knows",
        "label_b_a": "Knows",
    },
    {"id": 2, "contact_type_a": "", "contact_sub_type_b": ""},
    {
        "id": 3,
        "name_a_b": "Tutor of",
        "label_a_b": "tutor",
        "label_b_a": "Of",
        "contact_sub_type_a": "Staff",
    },
    {
        "id": 4,
        "label_a_b": "Tutor",
        "label_b_a": "Of",
        "contact_type_b": "Organization",
    },
    {
        "id": 5,
        "name_a_b": "Employee of",
        "name_b_a": "Employer of",
        "label_a_b": "Works at",
        "contact_type_a": "Individual",
        "always_permission_b_a": True,
    },
    {
        "id": 6,
        "name_a_b": "Heads",
        "name_b_a": "Headed by",
        "always_permission_a_b": True,
    },
]

MEMBERSHIP_TYPES = [
    {
        "id": 1,
        "relationship_type_id": [5, 1, 1],
        "relationship_direction": ["b_a", "a_b", "a_b"],
    },
    {
        "id": 2,
        "relationship_type_id": [2, None, 1, 7, 6],
        "relationship_direction": ["a_b", "a_b", "b_a", "b_a"],
    },
    {"id": 3, "relationship_type_id": [], "relationship_direction": []},
    {"id": 4, "relationship_type_id": [5]},
]


class EdgeCaseTables:
    """Generate rows for all source tables deterministically from a seed. Contact 1 is a hot key."""

    def __init__(self, seed: int, num_contacts: int = 40):
        self.random = Random(seed)
        self.contacts = num_contacts
        self.pairs = [
            (self.contact_id(), self.contact_id()) for _ in range(2 * num_contacts)
        ]

    def rows(self) -> dict[str, list[dict]]:
        """Generate the rows of every source table, keyed by table name."""
        n = self.contacts
        group_pairs = sorted(
            {(self.group_id(), self.contact_id()) for _ in range(4 * n)}
        )
        return {
            "contact": self.table(n, self.contact),
            "contact_relationship": self.table(
                5 * n, lambda key: {"id": key, **self.relationship()}
            ),
            "relationship_type": RELATIONSHIP_TYPES,
            "relationship_change": self.feed(6 * n, self.change),
            "capability": [
                {"user_id": key, **self.rights()} for key in range(1, n + 2) if key % 7
            ],
            "contact_group": self.table(10, self.group),
            "group_contact": [
                {
                    "id": key,
                    "group_id": group_id,
                    "contact_id": contact_id,
                    "status": self.pick(*GROUP_STATUSES),
                }
                for key, (group_id, contact_id) in enumerate(
                    self.random.sample(group_pairs, len(group_pairs)), 1
                )
            ],
            "subscription_history": self.feed(15 * n, self.subscription),
            "membership": self.memberships(),
            "membership_type": MEMBERSHIP_TYPES,
            "contact_record": self.feed(6 * n, self.record),
            "user_request": self.feed(30 * n, self.request),
        }

    def pick(self, *values):
        return self.random.choice(values)

    def flag(self, probability: float) -> bool | None:
        return (
            True
            if self.random.random() < probability
            else self.pick(False, False, False, False, None)
        )

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def contact_id(self) -> int:
        return (
            1
            if self.random.random() < 0.15
            else self.random.randint(1, self.contacts + 2)
        )

    def group_id(self) -> int:
        return self.random.randint(1, 11)

    def moment(self) -> datetime:
        day = self.pick(
            datetime(2020, 5, 1),
            datetime(2023, 3, 26),
            datetime(2023, 12, 31),
            datetime(2024, 6, 30),
        )
        return day + timedelta(
            hours=self.pick(0, 0, 2, 24), milliseconds=self.pick(0, 0, 1500)
        )

    def table(self, size: int, row_factory: Callable[[int], dict]) -> list[dict]:
        return [row_factory(key) for key in range(1, size + 1)]

    def feed(self, size: int, row_factory: Callable[[int], dict]) -> list[dict]:
        rows = self.table(size, row_factory)
        rows += self.random.choices(rows, k=size // 10)
        return self.random.sample(rows, len(rows))

    def contact(self, key: int) -> dict:
        def generate_entries(field: str, *values: str | None) -> list | None:
            size = self.pick(0, 1, 2, 3)
            return self.maybe(
                [
                    self.maybe(
                        {"is_primary": self.flag(0.5), field: self.pick(*values)}
                    )
                    for _ in range(size)
                ]
            )

        return {
            "id": key,
            "contact_type": self.pick(*CONTACT_TYPES),
            "contact_sub_type": self.pick(*SUBTYPES),
            "sort_name": self.pick(*NAMES),
            "display_name": self.pick(None, "Arn", "arn"),
            "job_title": self.pick(*TEXTS),
            "employer_id": self.pick(None, *(b for a, b in self.pairs if a == key)),
            "organization_name": self.pick(None, "Arn", "Arn "),
            "is_deleted": key != 1 and self.maybe(self.random.random() < 0.12),
            "is_deceased": self.flag(0.15),
            "primary_contact_id": self.pick(None, self.contact_id()),
            "tags": self.pick(
                None, [], ["chess"], ["chess", "choir", "chess"], [None, "Chess"]
            ),
            "addresses": generate_entries("city", None, "Éstby", "éstby", " Éstby"),
            "emails": generate_entries("email", None, "a@example.org", "B@example.org"),
            "phones": generate_entries("phone", None, "555-0100", "555 0101"),
        }

    def relationship(self) -> dict:
        endpoints = self.pick(*self.pairs)[:: self.pick(1, 1, 1, -1)]
        return {
            "contact_id_a": endpoints[0],
            "contact_id_b": endpoints[1],
            "relationship_type_id": self.pick(1, 1, 1, 2, 3, 4, 5, 5, 5, 6, 7),
            "start_date": self.pick(*DATES),
            "end_date": self.pick(*DATES),
            "is_active": self.flag(0.8),
            "description": self.pick(*TEXTS),
            **{flag: self.flag(0.2) for flag in PERMISSION_FLAGS},
            "case_id": self.pick(None, None, None, 1, 2, 3),
            "custom": self.pick(*CUSTOM_FIELD_VALUES),
        }

    def change(self, key: int) -> dict:
        max_id = 5 * self.contacts
        op = self.pick(
            "create", "create", "create", "edit", "edit", "edit", "edit", "delete"
        )
        supplied_fields = [
            name for name in RELATIONSHIP_FIELDS if self.random.random() < 0.3
        ]
        if op == "create":
            target_id = max_id + key
            supplied_fields += self.maybe(ENDPOINT_AND_TYPE_COLUMNS) or []
        else:
            target_id = self.pick(
                3,
                *self.random.choices(range(1, max_id), k=4),
                max_id + self.random.randint(1, max_id)
            )
        values = {
            name: self.maybe(value) for name, value in self.relationship().items()
        }
        return {
            "change_id": key,
            "ts": self.moment(),
            "op": op,
            "id": target_id,
            **values,
            "supplied": self.maybe(supplied_fields),
        }

    def rights(self) -> dict:
        return {
            right: self.flag(0.08 if right in ("view_all", "edit_all") else 0.5)
            for right in RIGHTS
        }

    def group(self, key: int) -> dict:
        saved_search = {
            "contact_type": self.pick(None, "", "Individual"),
            "contact_sub_type": self.pick(None, "", "Staff"),
            "tag": self.pick(None, None, "chess"),
            "city": self.pick(None, "", "ÉSTBY"),
            "operator": self.pick(None, "OR", "or"),
        }
        return {
            "id": key,
            "name": self.pick(*NAMES),
            "title": self.pick(*NAMES),
            "visibility": self.pick(
                None, "Public", "Public", "User and User Admin Only"
            ),
            "is_active": self.flag(0.85),
            "is_hidden": self.flag(0.1),
            "saved_search_id": self.pick(None, None, key),
            "saved_search": self.maybe(saved_search),
            "parent_id": self.maybe(self.group_id()),
        }

    def subscription(self, key: int) -> dict:
        return {
            "id": key,
            "group_id": self.group_id(),
            "contact_id": self.contact_id(),
            "date": self.maybe(self.moment()),
            "method": self.pick(None, "Email", "Email", "Web", "email"),
            "status": self.pick(*GROUP_STATUSES),
            "tracking": self.pick(*TEXTS),
        }

    def memberships(self) -> list[dict]:
        contact_by_membership = {
            key: self.contact_id() for key in range(1, 4 * self.contacts)
        }
        related_pairs = {*self.pairs, *(pair[::-1] for pair in self.pairs)}
        rows = []
        for key, contact_id in contact_by_membership.items():
            owner_ids = [
                owner_id
                for owner_id, owner_contact_id in contact_by_membership.items()
                if (owner_contact_id, contact_id) in related_pairs
            ]
            rows.append(
                {
                    "id": key,
                    "contact_id": contact_id,
                    "membership_type_id": self.pick(1, 1, 1, 1, 2, 2, 3, 4, 5),
                    "status": self.pick(*MEMBERSHIP_STATUSES),
                    "owner_membership_id": self.pick(
                        None, self.pick(key, 9999, *owner_ids)
                    ),
                    "max_related": self.pick(None, None, 0, 1, 2, 3, -1),
                    "start_date": self.pick(*DATES),
                }
            )
        return rows

    def record(self, key: int) -> dict:
        return {
            "id": key,
            "record_type": self.pick(
                "contribution", "contribution", "mailing", "mailing", "case", "note"
            ),
            "contact_id": self.maybe(self.contact_id()),
            "source_contact_id": self.maybe(self.contact_id()),
            "group_id": self.maybe(self.group_id()),
            "ts": self.maybe(self.moment()),
            "status": self.pick(None, "Completed", "Completed", "Opened"),
            "amount": self.pick(None, Decimal("-0.01"), Decimal("9999999999.99")),
        }

    def request(self, key: int) -> dict:
        action = (
            "merge"
            if key % 50 == 0
            else "purge" if key % 301 == 0 else self.pick(*ACTIONS)
        )
        user_id = self.contact_id()
        valid_dates = (
            None,
            "",
            "null",
            "2024-02-29",
            " 20240229 ",
            "20240229999999",
            "0001-01-01",
        ) * 4
        invalid_dates = ("2023-02-29", "00000101", "2024-2-9", "20240229\n", "NULL")
        params = {
            "context": self.pick(None, "all", "past", "ALL"),
            "contact_type": self.pick(None, "", "Individual"),
            "tag": self.pick(None, "", "chess"),
            "name": self.pick(None, "", "R", "aR", "ARN", "rn, r", "%_", "𝒳a", "\n"),
            "operator": self.pick(None, "OR"),
            "deleted_contacts": self.pick("0", "0", "1"),
            "public_only": self.pick("0", "1"),
            "status": self.pick(*GROUP_STATUSES),
            "method": self.pick(None, "Web"),
            "relationship_type_id": self.pick(
                *("1_a_b", " 05_b_a", "3_a_b") * 3, "7_a_b", "5_a_a", "9" * 19 + "_a_b"
            ),
            "start_date": self.pick(*valid_dates, *invalid_dates),
            "end_date": self.pick(*valid_dates, *invalid_dates),
            "description": self.pick(*TEXTS),
            **{
                flag: self.pick(*("1", "0", "", " 1", None) * 6, "yes")
                for flag in ("is_active", *PERMISSION_FLAGS)
            },
        }
        return {
            "request_id": key,
            "batch_id": 2 * user_id + self.pick(0, 1),
            "ts": datetime(
                2024, 6, self.pick(10, 15, 30), self.pick(0, 23), self.pick(0, 59)
            ),
            "user_id": self.maybe(user_id),
            "action": action,
            "contact_id": self.maybe(
                self.pick(user_id, *(self.contact_id() for _ in range(7)))
            ),
            "other_id": self.maybe(self.contact_id()),
            "group_id": (
                self.pick(None, None, self.group_id())
                if action == "search"
                else self.maybe(self.group_id())
            ),
            "page": self.pick(None, 0, 1, 1, 2, 2**31 - 1),
            "page_size": self.pick(None, -1, 2, 5, 2**31 - 1),
            "params": self.maybe(
                {
                    name: value
                    for name, value in params.items()
                    if self.random.random() < 0.85
                }
            ),
        }
