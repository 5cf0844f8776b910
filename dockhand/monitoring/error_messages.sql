SELECT * FROM message_log WHERE regexp_full_match(message_type, '[Ee][Rr][Rr][Oo][Rr]')
