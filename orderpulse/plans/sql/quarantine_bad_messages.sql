SELECT topic, seq, reason, msg_key, msg_value FROM judged_messages WHERE reason IS NOT NULL
