"""PII masking for analyst-facing views."""

from tillhouse.functions.text import is_not_blank


def mask_name(name: str) -> str:
    """Mask a name as its first character followed by ``***``. Blank names become null."""
    return f"IF({is_not_blank(name)}, concat(left({name}, 1), '***'), NULL)"


def mask_email(email: str) -> str:
    """Replace everything between the first character and the last ``@`` with ``***``.

    Values without ``@`` become ``INVALID_EMAIL``. A bare ``@domain`` identifies no individual and is left unchanged.
    """
    return f"""CASE
        WHEN locate('@', {email}, 2) > 0 THEN concat(left({email}, 1), '***@', substring_index({email}, '@', -1))
        WHEN NOT startswith({email}, '@') THEN 'INVALID_EMAIL'
        ELSE {email}
    END"""
