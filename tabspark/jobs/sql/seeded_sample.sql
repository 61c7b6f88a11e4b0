SELECT passenger_id, (row_number() OVER (ORDER BY md5('42:' || passenger_id)))::INTEGER AS draw_no,
    survived, sex, travel_class
FROM passengers
QUALIFY draw_no <= 500
