"""Column decryption, and credential redaction for logs."""

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dockhand.functions.columns import ColumnOrName, column
from dockhand.runtime import create_small_dataframe

AES_BLOCK_BYTES = 16
MASK = "***"

# Matches either credential parameter of a logged COPY statement, along with its value.
_ACCESS_KEY_PATTERN = r"(access_key_id=|secret_access_key=)[^;' \t\r\n]+"
# Matches a password in a connection string, either as a parameter or as `//user:password@host`.
_PASSWORD_PATTERN = re.compile(
    r"((?:password|pwd)=)[^;&'\s]+|(//[^/:@\s]+:)[^/@\s]+(?=@)", re.IGNORECASE
)


def mask_access_keys(text: ColumnOrName) -> Column:
    """Mask access key values, leaving all other text unchanged."""
    return F.regexp_replace(column(text), _ACCESS_KEY_PATTERN, f"$1{MASK}")


def redact_credentials(message: str) -> str:
    """Redact access keys and connection passwords from a loader message."""
    return _PASSWORD_PATTERN.sub(
        rf"\1\2{MASK}", re.sub(_ACCESS_KEY_PATTERN, rf"\1{MASK}", message)
    )


def secret_key(spark: SparkSession, key: str | bytes) -> Column:
    """Return an AES-128 key as a scalar subquery.

    A literal would leak into query plans, event logs and error messages. The key is instead
    wrapped in a single-row DataFrame, for which Spark prints only the column name.
    """
    key = key.encode() if isinstance(key, str) else key
    if len(key) != AES_BLOCK_BYTES:
        raise ValueError(
            f"The key must have {AES_BLOCK_BYTES} bytes, since it is also the IV"
        )
    return create_small_dataframe(spark, [(key,)], "key binary").scalar()


def decrypt_hex(ciphertext: ColumnOrName, key: Column) -> Column:
    """Decrypt hex-encoded AES-CBC ciphertext, using the key as the IV.

    Return null unless the input is complete hex blocks with valid padding and UTF-8 plaintext.
    """
    ciphertext = column(ciphertext)
    is_block_aligned_hex = ciphertext.rlike(
        rf"\A(?:[0-9A-Fa-f]{{{2 * AES_BLOCK_BYTES}}})++\z"
    )
    iv_and_ciphertext = F.concat(key, F.unhex(ciphertext))
    plaintext = F.try_aes_decrypt(iv_and_ciphertext, key, F.lit("CBC"), F.lit("PKCS"))
    return F.when(is_block_aligned_hex, F.try_validate_utf8(plaintext.cast("string")))
