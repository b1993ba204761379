"""Reference implementation of the access cache, computed per user from dictionaries indexed by primary key."""

from datetime import date


def get_active_grant_edges(relationships: dict, as_of: date) -> set[tuple]:
    """Return an (is_edit, source, target) edge for every grant active on `as_of`."""
    edges = set()
    for row in relationships.values():
        if row["is_active"] and (row["start_date"] or as_of) <= as_of <= (
            row["end_date"] or as_of
        ):
            for src, dst in ("ab", "ba"):
                can_edit, can_view = (
                    row.get(f"is_permission_{src}_{dst}{suffix}")
                    for suffix in ("", "_v")
                )
                edit_flags = (False, True) if can_edit else (False,) if can_view else ()
                edges |= {
                    (is_edit, row[f"contact_id_{src}"], row[f"contact_id_{dst}"])
                    for is_edit in edit_flags
                }
    return edges


def build_expected_cache(tables: dict, as_of: date) -> set[tuple]:
    edges = get_active_grant_edges(tables["contact_relationship"], as_of)
    contacts = tables["contact"]
    active_ids = {
        contact_id
        for contact_id in contacts
        if contacts[contact_id]["is_deleted"] is False
    }
    cache = set()
    for user_id, rights in tables["capability"].items():
        for is_edit, operation in ((False, "View"), (True, "Edit")):
            allow_all, allow_assigned, allow_self = (
                rights.get(f"edit_{scope}")
                or not is_edit
                and rights.get(f"view_{scope}")
                for scope in ("all", "assigned", "self")
            )
            visited, frontier = set(), {user_id} if allow_assigned else set()
            while (
                new_ids := {
                    dst
                    for edge_is_edit, src, dst in edges
                    if edge_is_edit == is_edit and src in frontier
                }
                - visited
            ):
                visited, frontier = visited | new_ids, new_ids & active_ids
            allowed_ids = (
                visited if rights.get("access_deleted") else visited & active_ids
            ) | ({user_id} if allow_self else set())
            cache |= {
                (user_id, target, operation)
                for target in allowed_ids
                if target in contacts and not allow_all
            }
    return cache
