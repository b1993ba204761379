"""Spark SQL expressions for contact, relationship and relationship type columns."""

# The `name_a_b` of the relationship type in which B is the employer of A.
EMPLOYMENT_TYPE_NAME = "Employee of"

# The id of the relationship type in which A is the head of household B.
HOUSEHOLD_HEAD_TYPE_ID = 6

# True if a relationship type has the same name in both directions.
IS_SYMMETRIC = "(name_a_b = name_b_a) IS TRUE"


def unordered_pair_keys(
    left_col: str = "contact_id_a", right_col: str = "contact_id_b"
) -> tuple[str, str]:
    """Return SQL for `low_id` and `high_id`, the order-independent join keys of a contact pair."""
    return (
        f"if({left_col} < {right_col}, {left_col}, {right_col}) AS low_id",
        f"if({left_col} < {right_col}, {right_col}, {left_col}) AS high_id",
    )


def primary_entry(entries: str) -> str:
    """Return SQL for the first primary entry of an address, email or phone array, or null if there is none."""
    return f"get(filter({entries}, entry -> entry.is_primary), 0)"


def custom_fingerprint(custom_col: str) -> str:
    """Return SQL for a hash of the populated entries in a custom field map, or '' if there are none.

    Null, '' and '0' all mean that a field is unset. Values can be long, so a SHA-256 digest of the
    sorted entries is shuffled instead.
    """
    entries = (
        f"map_entries(map_filter({custom_col}, (field, held) -> held NOT IN ('', '0')))"
    )
    return f"if(size({entries}) > 0, sha2(to_json(sort_array({entries})), 256), '')"
