SELECT passenger_id, is_test, age, fare, sex, travel_class, embarked FROM $filled_passengers
