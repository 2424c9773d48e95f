from dailylake.cli import main

main()
