-- One row per raw passenger and column; `text` is null where the value is missing.
SELECT dataset, cell.column_name, cell.text, cell.number
FROM (
    SELECT dataset, unnest([
        {'column_name': 'pclass', 'text': pclass::VARCHAR, 'number': NULL},
        {'column_name': 'sex', 'text': sex, 'number': NULL},
        {'column_name': 'age', 'text': if(isnan(age), NULL, age)::VARCHAR, 'number': if(isnan(age), NULL, age)},
        {'column_name': 'sibsp', 'text': sibsp::VARCHAR, 'number': NULL},
        {'column_name': 'parch', 'text': parch::VARCHAR, 'number': NULL},
        {'column_name': 'fare', 'text': if(isnan(fare), NULL, fare)::VARCHAR, 'number': if(isnan(fare), NULL, fare)},
        {'column_name': 'embarked', 'text': embarked, 'number': NULL}
    ]) AS cell
    FROM {{raw_passengers}}
)
