-- The attributes that hold category codes.
SELECT unnest([
    'marital_status', 'gender', 'scholarship', 'mother_qualification', 'father_qualification',
    'mother_occupation', 'father_occupation'
]) AS name
