"""Incremental UTF-8 decoding, for byte-level tokens that end in the middle of a character."""

# The well-formed byte sequences of the Unicode standard, as (min byte, max byte, next state).
_TRANSITION_RULES = {
    "whole": [
        (0x00, 0x7F, "whole"),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one more": [(0x80, 0xBF, "whole")],
    "two more": [(0x80, 0xBF, "one more")],
    "three more": [(0x80, 0xBF, "two more")],
    "after E0": [(0xA0, 0xBF, "one more")],
    "after ED": [(0x80, 0x9F, "one more")],
    "after F0": [(0x90, 0xBF, "two more")],
    "after F4": [(0x80, 0x8F, "two more")],
}
_TRANSITIONS = {
    (state, byte): next_state
    for state, rules in _TRANSITION_RULES.items()
    for min_byte, max_byte, next_state in rules
    for byte in range(min_byte, max_byte + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character once its last byte arrives, and U+FFFD for ill-formed bytes."""

    def __init__(self) -> None:
        self._state, self._held = "whole", b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data``, buffering any trailing partial one."""
        buffer = self._held + data
        if len(data) > _MAX_PENDING_BYTES:
            # UTF-8 is self-synchronizing, so the state depends only on the trailing bytes.
            self._state, self._held = "whole", b""
        for byte in data[-_MAX_PENDING_BYTES:]:
            self._step(byte)
        return buffer[: len(buffer) - len(self._held)].decode(errors="replace")

    def close(self) -> str:
        """Reset the decoder for reuse, returning U+FFFD if the input ended mid-character."""
        pending, self._state, self._held = self._held, "whole", b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""

    def _step(self, byte: int) -> None:
        if (self._state, byte) not in _TRANSITIONS:
            self._state, self._held = "whole", b""
        self._state = _TRANSITIONS.get((self._state, byte), "whole")
        self._held = b"" if self._state == "whole" else self._held + bytes([byte])
