"""Declared schemas of the input tables. All times are UTC."""

_ROOM_FIELDS = "room_name string, co2_device_uuid string, camera_device_uuid string, m3 double, m2 double"
_SAVED_NETWORK_FIELDS = (
    "saved_at timestamp_ntz, "
    "layers array<struct<weights: array<array<double>>, bias: array<double>>>, "
    "mean array<double>, scale array<double>"
)

SCHEMAS = {
    "measurements": (
        "measurement_id bigint, device_id string, type string, value string, datetime timestamp_ntz"
    ),
    "messages": "message_id bigint, received_at timestamp_ntz, topic string, payload string",
    "sensor_reads": "device_id string, read_at timestamp_ntz, co2 bigint",
    "rooms": (
        f"room_id bigint, {_ROOM_FIELDS}, "
        "start_measurements timestamp_ntz, end_measurements timestamp_ntz"
    ),
    "room_changes": (
        "change_id bigint, changed_at timestamp_ntz, change_kind string, room_id bigint, "
        f"{_ROOM_FIELDS}, start_date date, start_time string, end_date date, end_time string"
    ),
    "frames": "frame_id bigint, device_id string, path string, captured_at timestamp_ntz",
    "detections": "frame_id bigint, class_id bigint",
    "classes": "class_id bigint, class_name string",
    "images": (
        "image_id bigint, device_id string, file_name string, captured_at timestamp_ntz, "
        "content binary"
    ),
    "depth_maps": "frame_id bigint, height int, width int, pixel_size double, depths array<float>",
    "room_models": f"room_id bigint, {_SAVED_NETWORK_FIELDS}",
    "general_model": f"model_key string, {_SAVED_NETWORK_FIELDS}",
    "image_networks": "network_id bigint, task string, onnx binary",
}

# Break timestamp ties by arrival order.
TIME_ORDER = ("datetime", "measurement_id")
