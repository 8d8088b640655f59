-- Reference result of kafka_decode: Kafka decode.
SELECT topic, "partition", "offset", try(decode(value)) AS text,
       coalesce(json_valid(try(decode(value))), false) AS is_json,
       MAP {'offset': CAST("offset" AS VARCHAR), 'partition': CAST("partition" AS VARCHAR)} AS metadata
FROM kafka_messages
