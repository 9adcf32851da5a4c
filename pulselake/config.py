"""Defaults shared by the jobs.

Every value here is also a keyword parameter of the function that uses it, so
a deployment can override it without editing the package.
"""

from __future__ import annotations

# Event names the change feed uses for the three kinds of change.
EVENT_NAMES = ("INSERT", "MODIFY", "REMOVE")

# Replay keys per source table: attribute names whose values identify an item.
DEFAULT_KEYS: dict[str, tuple[str, ...]] = {
    "workout_log": ("user_id", "timestamp"),
    "users": ("user_id",),
}

# A heart rate at or above this many beats per minute is dangerously high.
HIGH_HEART_RATE = 180

# Activities the workout form offers, compared exactly.
ACTIVITIES = ("Running", "Cycling", "Swimming", "Yoga")

# Prefix and hex width of generated user ids.
USER_ID_PREFIX = "USER-"
USER_ID_HEX_DIGITS = 8

# Advice prompts. Each has four slots, filled in order with activity,
# duration, calories and heart rate.
HIGH_PROMPT = (
    "Workout log entry: activity {}, {} minutes, {} kcal, average pulse {} (above the safe limit). "
    "Answer with one brief and urgent sentence of warning: stop and cool down, drink water, get "
    "medical help. Leave out any praise."
)
NORMAL_PROMPT = (
    "Workout log entry: activity {}, {} minutes, {} kcal, average pulse {}. Sum it up in one brief "
    "and encouraging sentence that reminds the athlete to cool down and to drink."
)

# Request settings of the text model.
MODEL_PROTOCOL_VERSION = "bedrock-2023-05-31"
MODEL_MAX_TOKENS = 50
MODEL_TEMPERATURE = 0.7

# Advice stored when the model gave none, one per risk class.
NORMAL_FALLBACK = "Great workout! Keep it up."
HIGH_FALLBACK = (
    "Your heart rate was dangerously high: stop, cool down, drink water and seek medical "
    "attention if you feel unwell."
)

# Alert subject and message; the message slots are user id and heart rate.
ALERT_SUBJECT = "Heart rate above the safe limit"
ALERT_MESSAGE = "\U0001F6A8 WARNING: User {} just logged a dangerously high heart rate of {} BPM!"

# Text the legacy staging job wrote for missing values.
LEGACY_NULL_TOKENS = ("nan", "None", "")

# Columns of a staged workout file: the item's attributes, then the fields the
# legacy staging job appended.
STAGED_WORKOUT_COLUMNS = ("user_id", "timestamp", "username", "activity", "duration", "calories",
                          "heart_rate", "ai_summary", "EventType", "created_at", "EventId",
                          "verified")

# Catalog names of the warehouse of live workouts and of that of all changes, whose columns differ.
WAREHOUSE_TABLE = "workouts_warehouse"
HISTORY_TABLE = "workouts_history"

# Catalog name of the old snapshot with inferred types.
TYPED_SNAPSHOT_TABLE = "workouts_snapshot"
