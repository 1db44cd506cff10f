"""Labels for the findings of a secret scan where nobody has judged them by hand.

A candidate is labelled a secret when it has the form of a known kind of key, or mixes letters
and digits after the name of a credential.  Plain numbers, words, paths, host
names and digests that are called so are false positives.  What no rule decides
has no label, and the forest does not learn from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm import secrets

# AWS, GitHub, GitLab, Slack, Stripe and similar, Google, npm, JSON web tokens.
KEY_FORMS = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{20,}|github_pat_\w{20,}|glpat-[\w-]{16,}|xox[abeprs]-[\w-]{10,}"
    r"|(?:sk|pk|rk)[-_][\w-]{16,}|AIza[\w-]{30,}|npm_[A-Za-z0-9]{30,}|eyJ[\w-]+\.[\w-]+\.[\w-]*)$"
)
# Words with at most a short number each, joined as in paths, host names and identifiers.
JOINED_WORDS = r"^[/._-]*[A-Za-z]+[0-9]{0,4}(?:[/._-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,4}))*[/._-]*$"
DIGEST_NAME = r"^(?:commit|revision|rev|checksum|digest|integrity|md5|sha(?:1|256|512)?)$"


def labelled(candidates: DataFrame) -> DataFrame:
    """The candidates with ``secret``: 1, 0, or null where no rule decides."""
    value, before = F.col("value"), F.col("word_before")
    named = before.rlike(secrets.CREDENTIAL_NAME) | (before == "key")
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.length("value") >= 8)
    joined = value.rlike(JOINED_WORDS) & value.rlike("[/._-]")
    plain = value.rlike("^[0-9/._+-]+$") | value.rlike("^[A-Z]?[a-z]+$") | joined | before.rlike(DIGEST_NAME)
    secret = F.when(value.rlike(KEY_FORMS) | (named & mixed & ~joined), 1).when(~named & plain, 0)
    return candidates.withColumn("secret", secret)
