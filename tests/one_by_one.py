"""Brute-force reference model that applies relationship changes sequentially, used to verify the parallel replay."""

from copy import deepcopy
from datetime import date

from kithgate.sources.schemas import (
    PERMISSION_FLAGS,
    RELATIONSHIP_DATES,
    RELATIONSHIP_FIELDS,
    SCHEMAS,
)

CURRENT = ("New", "Current", "Grace")
ACTIVE_STATUSES = (*CURRENT, "Pending")
DEFAULTS = {
    "is_active": True,
    "description": "",
    **dict.fromkeys(PERMISSION_FLAGS, False),
}


def ends(row: dict) -> set:
    return {row["contact_id_a"], row["contact_id_b"]}


def get_populated_custom_fields(row: dict) -> dict:
    return {
        field: value
        for field, value in dict(row["custom"] or {}).items()
        if value not in (None, "", "0")
    }


class ReferenceModel:
    """In-memory model that stores tables as dictionaries keyed by ID and logs each change's effects in `journal`."""

    def __init__(self, rows: dict[str, list[dict]], as_of: date):
        def index_by_id(table: str) -> dict[int, dict]:
            return {
                row["id"]: {**dict.fromkeys(SCHEMAS[table]), **deepcopy(row)}
                for row in rows.get(table, [])
            }

        self.as_of = as_of
        self.contacts = index_by_id("contact")
        self.relationships = index_by_id("contact_relationship")
        self.types = index_by_id("relationship_type")
        self.memberships = index_by_id("membership")
        self.membership_types = index_by_id("membership_type")
        self.last_id = max(
            (
                max(m["id"], m["owner_membership_id"] or 0)
                for m in self.memberships.values()
            ),
            default=0,
        )
        self.journal: list[tuple] = []
        self.change_id = None

    def save_all(self, changes: list[dict]) -> None:
        for self.change_id, change in sorted(
            {change["change_id"]: change for change in changes}.items()
        ):
            payload = {name: change.get(name) for name in change["supplied"] or []}
            payload = {
                name: value
                for name, value in payload.items()
                if value is not None or name in RELATIONSHIP_DATES
            }
            getattr(self, change["op"])(change["id"], payload)

    def note(self, effect: str, key: int, contact_id: int | None = None) -> None:
        self.journal.append((self.change_id, effect, key, contact_id))

    def create(self, key: int, payload: dict) -> None:
        row = {"id": key, **dict.fromkeys(RELATIONSHIP_FIELDS), **DEFAULTS, **payload}
        if key in self.relationships:
            self.note("id_taken", key)
        elif self.is_duplicate(row, payload):
            self.note("duplicate", key)
        else:
            self.store(row, None, payload)

    def is_duplicate(self, row: dict, payload: dict) -> bool:
        match_columns = [
            "relationship_type_id",
            *(name for name in (*RELATIONSHIP_DATES, "case_id") if name in payload),
        ]
        return any(
            ends(other) == ends(row)
            and other["id"] != row["id"]
            and all(other[name] == row[name] for name in match_columns)
            and get_populated_custom_fields(other)
            == get_populated_custom_fields({"custom": payload.get("custom")})
            for other in self.relationships.values()
        )

    def edit(self, key: int, payload: dict) -> None:
        if key in self.relationships:
            self.store(
                {**self.relationships[key], **payload}, self.relationships[key], payload
            )
        else:
            self.note("not_found", key)

    def delete(self, key: int, payload: dict) -> None:
        if row := self.relationships.pop(key, None):
            self.note("deleted", key, row["contact_id_a"])
            self.clear_employer(row)
            self.revoke(row)
        else:
            self.note("not_found", key)

    def store(self, row: dict, old_row: dict | None, payload: dict) -> None:
        if not self.is_valid(row):
            self.note("invalid", row["id"])
            return
        self.note("saved" if old_row else "created", row["id"], row["contact_id_a"])
        self.relationships[row["id"]] = row
        for direction in ("a_b", "b_a"):
            if self.types[row["relationship_type_id"]][
                f"always_permission_{direction}"
            ]:
                row[f"is_permission_{direction}"] = True
        if row["relationship_type_id"] == 6:
            self.contacts[row["contact_id_b"]]["primary_contact_id"] = row[
                "contact_id_a"
            ]
            self.note("household_head_set", row["contact_id_b"], row["contact_id_a"])
        if payload.get("is_active") is False:
            self.clear_employer(row)
        if (
            payload.get("is_active") is False
            or old_row
            and (payload.get("end_date") or date.max) < self.as_of
        ):
            self.revoke(row)
        if old_row and old_row["relationship_type_id"] != row["relationship_type_id"]:
            self.expire(old_row)
        if row["is_active"] and (row["start_date"] or date.min) <= self.as_of <= (
            row["end_date"] or date.max
        ):
            self.pass_on(row)

    def is_valid(self, row: dict) -> bool:
        rel_type = self.types.get(row["relationship_type_id"])
        contacts = {side: self.contacts.get(row[f"contact_id_{side}"]) for side in "ab"}
        return rel_type is not None and all(
            contact is not None
            and rel_type[f"contact_type_{side}"] in (None, "", contact["contact_type"])
            and rel_type[f"contact_sub_type_{side}"]
            in (None, "", *(contact["contact_sub_type"] or []))
            for side, contact in contacts.items()
        )

    def clear_employer(self, row: dict) -> None:
        contact = self.contacts.get(row["contact_id_a"], {})
        is_employment = (
            self.types.get(row["relationship_type_id"], {}).get("name_a_b")
            == "Employee of"
        )
        if is_employment and contact.get("employer_id") == row["contact_id_b"]:
            contact["employer_id"] = None
            self.note("employer_cleared", contact["id"], contact["id"])

    def listed(self, membership: dict, column: str = "relationship_type_id") -> list:
        return (
            self.membership_types.get(membership["membership_type_id"], {}).get(column)
            or []
        )

    def copies_over(self, row: dict) -> list[dict]:
        return [
            membership
            for membership in self.memberships.values()
            if (owner := self.memberships.get(membership["owner_membership_id"]))
            and {membership["contact_id"], owner["contact_id"]} == ends(row)
            and row["relationship_type_id"] in self.listed(membership)
        ]

    def revoke(self, row: dict) -> None:
        for membership in self.copies_over(row):
            del self.memberships[membership["id"]]
            self.note("membership_revoked", membership["id"], membership["contact_id"])

    def expire(self, old_row: dict) -> None:
        remaining_type_ids = {
            row["relationship_type_id"]
            for row in self.relationships.values()
            if ends(row) == ends(old_row)
        }
        for membership in self.copies_over(old_row):
            if membership[
                "status"
            ] in ACTIVE_STATUSES and remaining_type_ids.isdisjoint(
                self.listed(membership)
            ):
                membership["status"] = "Expired"
                self.note(
                    "membership_expired", membership["id"], membership["contact_id"]
                )

    def pass_on(self, row: dict) -> None:
        rel_type = self.types[row["relationship_type_id"]]
        is_symmetric = (
            rel_type["name_a_b"] is not None
            and rel_type["name_a_b"] == rel_type["name_b_a"]
        )
        a, b = row["contact_id_a"], row["contact_id_b"]
        edges = (
            {a: (b, "a_b"), b: (a, "a_b" if is_symmetric else "b_a")} if a != b else {}
        )
        for owner in [
            m
            for m in self.memberships.values()
            if m["contact_id"] in edges and m["status"] in ACTIVE_STATUSES
        ]:
            recipient_id, direction = edges[owner["contact_id"]]
            if (rel_type["id"], direction) in zip(
                self.listed(owner), self.listed(owner, "relationship_direction")
            ):
                self.offer(owner, recipient_id)

    def offer(self, owner: dict, recipient_id: int) -> None:
        inherited_memberships = [
            m
            for m in self.memberships.values()
            if m["owner_membership_id"] == owner["id"]
        ]
        owner_parent = self.memberships.get(owner["owner_membership_id"], {})
        if recipient_id in (
            owner_parent.get("contact_id"),
            *(m["contact_id"] for m in inherited_memberships),
        ):
            return
        if (
            owner["max_related"] is not None
            and sum(m["status"] in CURRENT for m in inherited_memberships)
            >= owner["max_related"]
        ):
            return
        self.last_id += 1
        self.memberships[self.last_id] = {
            **owner,
            "id": self.last_id,
            "contact_id": recipient_id,
            "owner_membership_id": owner["id"],
            "status": (
                "Deceased"
                if self.contacts[recipient_id]["is_deceased"]
                else owner["status"]
            ),
        }
        self.note("membership_inherited", self.last_id, recipient_id)


class FormEditModel(ReferenceModel):
    """Reference model that also rejects edits duplicating another relationship. `saved` maps change IDs to saved rows."""

    def __init__(self, rows: dict[str, list[dict]], as_of: date):
        super().__init__({**rows, "membership": []}, as_of)
        self.saved: dict[int, dict] = {}

    def store(self, row: dict, old_row: dict | None, payload: dict) -> None:
        if self.is_duplicate(row, payload):
            self.note("duplicate", row["id"])
            return
        super().store(row, old_row, payload)
        if self.relationships[row["id"]] is row:
            self.saved[self.change_id] = row
