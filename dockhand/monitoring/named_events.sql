SELECT DISTINCT *,
       translate(event_name, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
FROM job_events
