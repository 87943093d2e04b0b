SELECT passenger_id, survived AS label, side FROM {{split_passengers}}
